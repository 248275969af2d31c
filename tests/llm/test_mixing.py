from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldtally.llm.mixing import (
    apply_mix,
    named_weights,
    plan_mix,
    prose_quality,
    cyclic_weights,
)
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def assert_plan_matches_reference(
    plan: list, rows: list[tuple], share: float = 1.0
) -> None:
    """Assert that a plan with cyclic weights 1, 2, 3 matches the reference targets."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: i % 3 + 1 for i, source in enumerate(sorted_sources)},
        share * sizes.total(),
    )
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def make_skewed_rows() -> list[tuple]:
    doc_counts = {"a": 300, "B": 2, "é": 40, "z": 9, None: 60, "": 25}
    rows = [
        (100 * len(source or "") + n, generate_text(n, 5 + n % 30), source)
        for source in doc_counts
        for n in range(doc_counts[source])
    ]
    return [
        *rows,
        *((*row, "odd") for row in make_edge_case_rows(2000)),
        (7, None, "wordless"),
        *[(8, generate_text(8, 90), "A")] * 90,
    ]


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5, 5.0])
def test_sources_reach_their_capped_targets(strained_spark, share):
    docs_df = create_documents_df(
        strained_spark, make_skewed_rows(), SOURCE_DOCUMENTS_SCHEMA
    )
    assert_plan_matches_reference(
        plan_mix(docs_df, cyclic_weights([1, 2, 3]), prose_quality(), share).collect(),
        make_skewed_rows(),
        share,
    )


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, strained_spark):
    docs_df = create_documents_df(spark, make_skewed_rows(), SOURCE_DOCUMENTS_SCHEMA)
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, cyclic_weights([1, 2, 3]), prose_quality())
    )
    repartitioned_df = create_documents_df(
        strained_spark, make_skewed_rows()[::-1], SOURCE_DOCUMENTS_SCHEMA
    ).repartition(5)
    plan = plan_mix(
        repartitioned_df, cyclic_weights([1, 2, 3]), prose_quality()
    ).collect()
    assert mixed_df.columns == docs_df.columns
    assert collect_row_counts(mixed_df, "doc_id", "source") == Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    rows = [
        (doc_id, "word", "web" if doc_id < 9000 else "spam") for doc_id in range(10_000)
    ]
    quality = F.element_at(
        F.array(F.lit(1.0), F.lit(4.0), F.lit(None), F.lit(float("nan"))),
        (F.col("doc_id") % 4 + 1).cast("int"),
    )
    plan_df = plan_mix(
        create_documents_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA),
        named_weights({"web": 1}),
        quality,
        share=0.05,
    )
    sample_counts = collect_row_counts(
        plan_df.filter("copies > 0").selectExpr("source", "doc_id % 4 AS kind"),
        "source",
        "kind",
    )
    assert (
        sample_counts.keys() == {("web", 0), ("web", 1)}
        and sample_counts.total() == 500
    )
    assert 2.9 < sample_counts["web", 1] / sample_counts["web", 0] < 4.8


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    assert (
        apply_mix(
            docs_df, plan_mix(docs_df, named_weights({}), prose_quality())
        ).collect()
        == []
    )
