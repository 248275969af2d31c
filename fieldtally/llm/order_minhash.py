"""Order MinHash fingerprints (Marçais et al., 2019), using only Spark built-in functions.

A text is a sequence of word k-mers. Repeated k-mers are numbered by occurrence, so their frequency matters. Each slot
of a fingerprint selects its lowest-ranked k-mer occurrences, sorts them into text order, and hashes that tuple. Two
texts match in a slot only if they share those k-mers in the same order, so the fraction of matching slots decreases
with edit distance, even when passages are only reordered.

All slots are ranked in one pass, as in fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017): each k-mer is
hashed to a slot, and short texts are hashed for extra rounds to fill all slots. Earlier rounds rank first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.corpus import let, repartition_if_small, valid_text

# Matches a word. Long runs are split so that texts without spaces still produce k-mers.
_WORD_PATTERN = r"\S{1,24}"
_HEX_DIGITS = 8
# Sorting plain longs is much faster than sorting structs, so sort keys pack the k-mer position into their low bits.
_POSITION_BITS = 28
_RANK_BITS = 27
_SLOT_SHIFT = _POSITION_BITS + _RANK_BITS
_DRAWS_PER_SAMPLE = 4


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint parameters. Fingerprints are only comparable if they were built with the same parameters."""

    kmer_words: int = 5
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.kmer_words, self.tuple_size, self.slots) < 1
            or self.slots > 1 << 63 - _SLOT_SHIFT
        ):
            raise ValueError(f"sizes must be positive, with at most 256 slots: {self}")

    def fingerprint(self, text: Column | str) -> Column:
        """Return a deterministic fingerprint of eight hex digits per slot. All null and blank texts share one value.

        A k-mer ends at every word, so texts shorter than k words still have k-mers. Whitespace only delimits words.
        """
        return let(
            let(
                F.regexp_extract_all(valid_text(text), F.lit(_WORD_PATTERN), 0),
                self._kmers,
            ),
            self._signature,
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of slots in which two fingerprints match, from 0 to 1, or null if either is null."""
        starts = F.sequence(
            F.lit(1), F.lit(self.slots * _HEX_DIGITS), F.lit(_HEX_DIGITS)
        )
        matches = F.transform(
            starts,
            lambda start: F.substring(left, start, _HEX_DIGITS)
            == F.substring(right, start, _HEX_DIGITS),
        )
        return (
            F.aggregate(
                matches, F.lit(0), lambda acc, is_match: acc + is_match.cast("int")
            )
            / self.slots
        )

    def _kmers(self, words: Column) -> Column:
        offsets = range(self.kmer_words)
        return F.transform(
            words,
            lambda _, i: F.xxhash64(*(F.get(words, i - offset) for offset in offsets)),
        )

    def _signature(self, kmers: Column) -> Column:
        by_kmer = F.sort_array(
            F.transform(
                kmers, lambda kmer, i: _high_bits(kmer, _POSITION_BITS).bitwiseOR(i)
            )
        )
        by_rank = F.sort_array(let(let(by_kmer, _hash_kmer_occurrences), self._throws))
        tuple_hashes = let(
            F.sort_array(let(by_rank, self._picks)),
            lambda samples: _tuple_hashes(samples, kmers),
        )
        slots = F.sequence(F.lit(0).cast("long"), F.lit(self.slots - 1))
        return F.array_join(
            let(
                tuple_hashes,
                lambda hashes: F.transform(slots, lambda slot: _to_hex(hashes[slot])),
            ),
            "",
        )

    def _throws(self, occurrences: Column) -> Column:
        """Build (slot, rank, position) sort keys. A rank is the round number followed by as many hash bits as fit."""
        target_draws = self.slots * self.tuple_size * _DRAWS_PER_SAMPLE
        n_rounds = F.ceil(target_draws / F.greatest(F.size(occurrences), F.lit(1)))

        def build_key(kmer: Column, round_id: Column, width: Column) -> Column:
            slot = F.pmod(
                F.xxhash64(F.shiftright(kmer, _POSITION_BITS), round_id),
                F.lit(self.slots),
            )
            rank = round_id * width + F.pmod(
                F.xxhash64(round_id, F.shiftright(kmer, _POSITION_BITS)), width
            )
            return (
                F.shiftleft(slot, _SLOT_SHIFT)
                .bitwiseOR(F.shiftleft(rank, _POSITION_BITS))
                .bitwiseOR(_extract_position(kmer))
            )

        def build_all_keys(width: Column) -> Column:
            rounds = F.sequence(F.lit(0), n_rounds - 1)
            return F.flatten(
                F.transform(
                    rounds,
                    lambda round_id: F.transform(
                        occurrences, lambda kmer: build_key(kmer, round_id, width)
                    ),
                )
            )

        return let(F.floor((1 << _RANK_BITS) / n_rounds), build_all_keys)

    def _picks(self, by_rank: Column) -> Column:
        """Select the first `tuple_size` keys per slot and clear their rank bits so they sort by slot and position."""
        samples = F.filter(
            by_rank,
            lambda key, i: _high_bits_differ(
                key, F.get(by_rank, i - self.tuple_size), _SLOT_SHIFT
            ),
        )
        return F.transform(
            samples,
            lambda key: _high_bits(key, _SLOT_SHIFT).bitwiseOR(_extract_position(key)),
        )


def with_fingerprints(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the `fingerprint` column, keeping all other columns. The job is map-only."""
    return repartition_if_small(docs).withColumn(
        "fingerprint", minhash.fingerprint("text")
    )


def _hash_kmer_occurrences(by_kmer: Column) -> Column:
    """Replace the k-mer in each sorted key with a hash of the k-mer and its occurrence number."""
    run_lengths = let(
        _run_bounds(by_kmer, _POSITION_BITS),
        lambda bounds: _transform_runs(bounds, lambda start, end: end - start),
    )
    occurrences = F.flatten(
        F.transform(run_lengths, lambda length: F.sequence(F.lit(1), length))
    )

    def rehash_key(key: Column, occurrence: Column) -> Column:
        return _high_bits(
            F.xxhash64(F.shiftright(key, _POSITION_BITS), occurrence), _POSITION_BITS
        ).bitwiseOR(_extract_position(key))

    return F.zip_with(by_kmer, occurrences, rehash_key)


def _tuple_hashes(samples: Column, kmers: Column) -> Column:
    """Return a map from each non-empty slot to the hash of its sampled k-mers in text order."""

    def build_entry(start: Column, end: Column) -> Column:
        slot_kmers = F.transform(
            F.slice(samples, start + 1, end - start),
            lambda key: F.get(kmers, _extract_position(key).cast("int")),
        )
        return F.struct(
            F.shiftright(F.get(samples, start), _SLOT_SHIFT), F.xxhash64(slot_kmers)
        )

    return F.map_from_entries(
        let(
            _run_bounds(samples, _SLOT_SHIFT),
            lambda bounds: _transform_runs(bounds, build_entry),
        )
    )


def _run_bounds(keys: Column, shift: int) -> Column:
    """Return the start index of each run of sorted keys with equal high bits, plus the end of the last run."""
    indices = F.sequence(F.lit(0), F.size(keys))
    return F.filter(
        indices,
        lambda i: (i == 0)
        | _high_bits_differ(F.get(keys, i), F.get(keys, i - 1), shift),
    )


def _transform_runs(
    bounds: Column, function: Callable[[Column, Column], Column]
) -> Column:
    return F.transform(
        F.slice(bounds, 2, F.size(bounds)),
        lambda end, i: function(F.get(bounds, i), end),
    )


def _high_bits_differ(key: Column, other: Column, shift: int) -> Column:
    return ~F.shiftright(key, shift).eqNullSafe(F.shiftright(other, shift))


def _high_bits(key: Column, shift: int) -> Column:
    return key.bitwiseAND(-1 << shift)


def _extract_position(key: Column) -> Column:
    return key.bitwiseAND((1 << _POSITION_BITS) - 1)


def _to_hex(tuple_hash: Column) -> Column:
    low_bits = F.zeroifnull(tuple_hash).bitwiseAND(16**_HEX_DIGITS - 1)
    return F.lower(F.lpad(F.hex(low_bits), _HEX_DIGITS, "0"))
