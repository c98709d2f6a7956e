"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.sources.frames import create_small_df

# Names that could collide with the operators' temporary columns, and names that need quoting.
CLASHING_COLUMNS = (
    *"key KEY_2 _key_0 _record_0 _runs_0 _spans_0 _path_0 _plan_0 _epoch_0 _part_0 _salt_0".split(),
    *"path plan part first ticket tokens size signals anchor start runs ids bucket lane count leaf".split(),
    "a.b",
    "two words",
)


def random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnoprstuvw"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
    parts: int = 3,
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(parts)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, non-ASCII and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "one"),
        (904, "Ünï ÇÖDÉ 漢字 🙂 " * 20),
        (None, random_text(60, 905)),
        (None, random_text(60, 906)),
        (None, None),
        (907, random_text(60, 907)),
        (907, random_text(60, 907)),
        (907, random_text(60, 908)),
        (-5, random_text(40_000, 909)),
    ]
