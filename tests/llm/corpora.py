"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pa ra ko la".split(),
    "bb": "sch ört zig ung ber keit üm".split(),
    "cc": "да ко ли ны ст ве ро".split(),
}
# Internal and output column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = (
    "document key first last content digest lines fingerprint group label size term terms entity ids "
    "chunk number count length piece pool copy cluster score predicted spans kept n_words lang_pred "
    "removed_lines component_id rank start a.b"
).split()


def generate_text(seed: int, n_words: int = 40, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "one"),
    (904, "Ünï 字 😀 x y\x00z"),
    (905, generate_text(905, 30_000)),
    (906, generate_text(906)),
    (906, generate_text(906)),
    (906, generate_text(907)),
    (None, generate_text(908)),
    (None, None),
    (-1, "x" * 3000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    return (
        make_df(spark, rows, "doc_id long, text string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
