"""Test that a group covering most of a corpus causes neither task skew nor an all-pairs join."""

import pytest

from tests.llm.corpora import create_df, generate_text
from tests.measure import assert_no_shuffle_skew, measured, rows_shuffled
from tillbook.llm.chunk_dedup import mark_repeated_chunks
from tillbook.llm.near_dedup import group_near_duplicates
from tillbook.llm.suffix_dedup import mark_repeated_strings

HOT_GROUP_SIZE = 3000


@pytest.fixture(scope="module")
def copies(spark):
    """Create equal numbers of exact and near-duplicates.

    AQE is disabled so that Spark neither coalesces nor splits shuffle partitions.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 12)
    text = generate_text(0, 40)
    return create_df(
        session,
        enumerate(
            [text] * HOT_GROUP_SIZE + [f"{n} {text} {n}" for n in range(HOT_GROUP_SIZE)]
        ),
    )


@pytest.mark.parametrize(
    ("mark", "whole"), [(mark_repeated_chunks, 1), (mark_repeated_strings, 0)]
)
def test_passage_in_every_document_causes_no_shuffle_skew(copies, mark, whole):
    with measured(copies.sparkSession) as stages:
        assert mark(copies).filter("n_removed = 0").count() == whole
    assert_no_shuffle_skew(stages, negligible_rows=300)


def test_near_duplicate_grouping_has_linear_shuffle_volume(copies):
    with measured(copies.sparkSession) as stages:
        assert (
            group_near_duplicates(copies).filter("component_id = 0").count()
            == 2 * HOT_GROUP_SIZE
        )
    assert rows_shuffled(stages) < 800 * HOT_GROUP_SIZE < HOT_GROUP_SIZE**2 / 3
