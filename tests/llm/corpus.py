"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row_key row kept size copies rank node digest slice length ids piece place host label limits "
    "n_words tokens outcome count document offset sequence_id number segments"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pä re si to vü".split()


def generate_text(seed: int, num_words: int, syllables: int = 3) -> str:
    """Generate random text in which repeated word 5-grams are very unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=syllables)) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with newly generated ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = generate_text(seed * 1000 + position, 1, syllables=5)
    return " ".join(words)


def make_df_from_rows(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, padding short tuples with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` not already present."""
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from tuples, always adding the conflicting columns."""
    return with_conflicting_columns(make_df_from_rows(spark, DOCUMENTS_SCHEMA, rows))


def stored(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def uses_python(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InPandas", "InArrow", "PythonRDD")
    )
