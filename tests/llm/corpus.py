"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql.functions import lit

from partwise.llm.datasets import COLUMNS
from partwise.runtime.frames import control_frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an ing ed wh sh ly ou".split(),
    "de": "sch ung ei ü keit pf ä tz ver ge".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "row key id digest kept size slice sketch found winner copies taken turn repeat score a.b"
).split()

WITHOUT_SKEW_HANDLING = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def generate_text(seed, num_words, language="en"):
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_df(spark, rows, schema="doc_id long, text string"):
    return control_frame(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df, data_dir, query):
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert collect_sorted_tuples(df) == sorted(expected.fetchall(), key=repr)
