"""Synthetic documents for the tests."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "kal vin tor ulf skog bjo rek".split(),
    "south": "ami lúa ópe zin dea qui ño".split(),
    "east": "при вет мир дом сло ва ку".split(),
}

# Text fragments whose boundaries are edge cases for pre-tokenization.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0'srelA1²é中🙂.-",
    "  ",
    "'ll",
    " the",
    "ing",
    "\r\n",
]

# Names that the operators use for output or internal columns.
CONFLICTING_COLUMNS = (
    "row key group node block bucket span identity count draw size shard slot score lang_pred ids kept copies target "
    "origin position n_tokens token_tree decoded vector conversation lines parent"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "north"
    source: str | None = "a"


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\r\n\x0b\x0c", source="blank"),
    Doc(4, "12 + 34 = 46!", lang=None),
    Doc(5, "K", source=None),
    Doc(6, generate_text(6, 40)),
    Doc(6, generate_text(6, 40)),
    Doc(6, generate_text(7, 30, "south"), "south", "b"),
    Doc(7, generate_text(6, 40).upper(), source="b"),
    Doc(None, generate_text(8, 25, "east"), "east", None),
    Doc(None, None, None, None),
    Doc(-(2**63), generate_text(9, 60_000), source="é"),
    Doc(2**63 - 1, generate_text(9, 60_000) + " tor"),
    Doc(10, "kal" * 3000),
    Doc(11, "ÓPE ami \x00 🙂's <|endoftext|>", "south", "B"),
    Doc(12, "ópe ami \x00 🙂's <|endoftext|>", "south", "B"),
]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        {**extra_columns, "with.dot": lit(1), "tags": create_map(lit("a"), lit(1))}
    )


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    return Counter(
        map(
            tuple,
            (
                rows.select(*columns or "*").collect()
                if isinstance(rows, DataFrame)
                else rows
            ),
        )
    )


def ascii_lower_bytes(text: str | None) -> bytes:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "").encode()


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", ascii_lower_bytes(text))


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each node's degree and the minimum ID in its connected component, by checking all pairs."""
    components = [{node} for node in range(len(ids))]
    degrees = Counter()
    for pair in combinations(range(len(ids)), 2):
        if has_edge(*pair):
            degrees.update(pair)
            merged = components[pair[0]] | components[pair[1]]
            for node in merged:
                components[node] = merged
    min_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return [(degrees[node], min_ids[node]) for node in range(len(ids))]
