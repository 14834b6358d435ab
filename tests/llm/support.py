"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditcast.llm.tables import SCHEMAS
from auditcast.runtime import create_small_df
from auditcast.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "!!! ???",
    "x",
    "\U0001d42f\U0001f600 é́ 中文 text\x00",
    "word " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id node row key count weight digest score spans found keys kept content value number place".split()


def documents(spark, texts):
    """Build a ``doc_id, text`` DataFrame with the conflicting columns from texts (auto-numbered) or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir, **tables) -> str:
    """Write all corpus tables, leaving unspecified tables empty. Short rows are padded with nulls."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def evaluate_column(spark, texts, column) -> list:
    """Evaluate ``column`` for each text and return the results in ``doc_id`` order."""
    rows = documents(spark, texts).select("doc_id", column.alias("result")).collect()
    return [row.result for row in sorted(rows, key=lambda row: row.doc_id)]


def random_words(rng: Random, count: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return edited


def brute_force_components(items: dict, are_linked) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each id to its degree and the smallest id in its connected component."""
    neighbours = {
        a: [b for b in items if a != b and are_linked(items[a], items[b])]
        for a in items
    }
    component_ids = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in items}


def collect_components(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    assert all(row.kept == (row[0] == row.component_id) for row in rows)
    return {row[0]: (row.n_links, row.component_id) for row in rows}


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
