"""Small test corpora and reference implementations of shared operator logic."""

import base64
import random
import re
from functools import cache
from pathlib import Path

import tiktoken
from pyspark.sql import functions as F

from chartwright.llm.bpe import SPLIT_PATTERN
from chartwright.llm.queries import RANKS_FILE, TOKENIZER_FILE
from chartwright.llm.segments import vocabulary_path
from tests.support import make_dataframe

RANKS_PATH = vocabulary_path(RANKS_FILE)
TOKENIZER_PATH = vocabulary_path(TOKENIZER_FILE)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "one two",
    "one two",
    "  padded\t\tand\r\nbroken \n\n up  ",
    "no\xa0break \xa0 and wide 　\n spaces\x85 \x1c here",
    "naïve café İstanbul ΣΊΣΥΦΟΣ 東京 🌙🌙 é",
    "it's they'll  'quoted' <|endoftext|> 12345 6.7",
    "nul\x00byte",
]


def random_text(seed, n_words):
    """Generate random words from a vocabulary large enough that texts with different seeds share no phrases."""
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices("abcdefghijklmnopqrstuvwxyzé", k=5)) for _ in range(n_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts, ids=None):
    return make_dataframe(
        spark, "doc_id long, text string", list(zip(ids or range(len(texts)), texts))
    ).repartition(3)


def with_conflicting_columns(docs, *names):
    """Add a constant string column for each name, to test for column name collisions."""
    return docs.withColumns({name: F.lit("mine") for name in names})


def write_corpus(spark, path, texts, ids=None):
    """Write ``texts`` as a documents table, alternating between two languages, and return the data directory."""
    lang = F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de")
    metadata_cols = {
        "lang": lang,
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    make_documents(spark, texts, ids).withColumns(metadata_cols).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def collect_sorted_by_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return sorted(rows, key=lambda row: row.doc_id)


def read_texts(spark, data_dir):
    return [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{data_dir}/documents.parquet")
        )
    ]


@cache
def tiktoken_encoder(path=RANKS_PATH):
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
