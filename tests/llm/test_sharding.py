import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from playtally.llm.queries import balanced_shards, read_table
from playtally.llm.sharding import ShardSettings, with_shards, write_shards
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_physical_plan


def size(text):
    return len((text or "").encode()) + 1


def compute_shard_bytes(rows, num_shards):
    """Assert that each shard's slots are contiguous, then return the shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(size(row.text) for row in rows_by_shard[shard])
        for shard in range(num_shards)
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return a skewed corpus where one text makes up a third of the rows and many others appear three times."""
    rng = random.Random(0)
    texts = [random_text(rng.randint(3, 20), seed) for seed in range(6000)]
    return list(enumerate(texts + texts[:1000] * 2 + [random_text(12, -1)] * 4000))


@pytest.mark.parametrize(
    "settings", [ShardSettings(), ShardSettings(shards=5, part_bytes=9000, seed=3)]
)
def test_shards_are_balanced_and_only_hot_key_is_split(spark, corpus, settings):
    rows = with_shards(make_documents(spark, corpus), settings).collect()
    sizes = compute_shard_bytes(rows, settings.shards)
    assert sorted(row[:2] for row in rows) == corpus
    assert sizes == pytest.approx(
        [sum(sizes) / settings.shards] * settings.shards, rel=0.005
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        corpus[-1][1]
    ]


@pytest.mark.parametrize(
    "settings",
    [ShardSettings(), ShardSettings(shards=1, part_bytes=100_000)],
    ids=["8", "1"],
)
def test_heavily_duplicated_row_is_distributed_across_shards_and_partitions(
    spark, corpus, settings
):
    input_rows = corpus[:8000] + [(None, corpus[-1][1])] * 4000
    rows = (
        with_shards(make_documents(spark, input_rows), settings)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    sizes = compute_shard_bytes(rows, settings.shards)
    assert Counter(row[:2] for row in rows) == Counter(input_rows)
    assert sizes == pytest.approx(
        [sum(sizes) / settings.shards] * settings.shards,
        rel=2 * settings.copy_tolerance,
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_shard_assignments_do_not_depend_on_input_layout_or_part_size(spark, corpus):
    baseline_df = with_shards(make_documents(spark, corpus, parts=1))
    repartitioned_df = with_shards(
        make_documents(spark, corpus[::-1], parts=7), ShardSettings(part_bytes=20_000)
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, "same")] * 50, [(1, "only")], []], ids=len
)
@pytest.mark.parametrize(
    "settings",
    [ShardSettings(part_bytes=10_000), ShardSettings(shards=1)],
    ids=["8", "1"],
)
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, rows, settings):
    result = with_shards(make_documents(spark, rows), settings).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    compute_shard_bytes(result, settings.shards)


def test_written_shards_round_trip_with_all_columns(spark, corpus, tmp_path):
    write_shards(
        with_clashing_columns(make_documents(spark, corpus[:500])),
        str(tmp_path / "shards"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        sorted(map(tuple, stored_df.select("doc_id", "text").collect())) == corpus[:500]
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 8
    assert_clashing_columns_preserved(stored_df)


def test_balanced_shards_query_covers_all_documents_with_one_shuffle(spark):
    data_dir = get_data_dir("sf0.01")
    result = balanced_shards(spark, data_dir)
    assert get_physical_plan(result).count("Exchange") == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = result.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        (row.size, row.text_crc32) == (size(row.text), zlib.crc32(row.text.encode()))
        for row in rows
    )
    sizes = compute_shard_bytes(rows, 8)
    assert max(abs(shard_bytes - sum(sizes) / 8) for shard_bytes in sizes) <= 2 * max(
        row.size for row in rows
    )
