"""Push request authentication."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The block size of SHA-256 and the two pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def signing_key(spark: SparkSession, secret: str) -> Column:
    """Return the secret and its HMAC pads as a scalar subquery. Literals would leak into query plans and event logs."""
    key = secret.encode()
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")
    row = {
        "secret": secret,
        "inner": bytes(byte ^ _INNER_PAD for byte in padded_key),
        "outer": bytes(byte ^ _OUTER_PAD for byte in padded_key),
    }
    return (
        spark.createDataFrame(pa.Table.from_pylist([row]))
        .select(F.struct(*row))
        .scalar()
    )


def hmac_sha256(body: Column, key: Column) -> Column:
    """Compute the lowercase hex HMAC-SHA256 of binary `body` using a key from `signing_key`."""
    inner_hash = F.unhex(F.sha2(F.concat(key["inner"], body), 256))
    return F.sha2(F.concat(key["outer"], inner_hash), 256)


def is_authentic(body: Column, signature: Column, token: Column, key: Column) -> Column:
    """Verify the request signature. Only unsigned requests fall back to comparing the token with the secret."""
    return F.when(
        signature != "", signature.eqNullSafe(hmac_sha256(body, key))
    ).otherwise(token.eqNullSafe(key["secret"]))
