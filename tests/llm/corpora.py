"""Builders for small test corpora. All test texts are synthetic, including the corrupted and meaningless ones."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from storetide.llm.corpus import DOCUMENTS, LABELS
from tests.builders import make_arrow_table, make_df

# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row content head digest origin run group kept keep_id verdict fingerprint keeper node root size draw range "
    "place epoch target weight end start length ids piece offset score words hits counts spans n_bytes"
).split()


def prose(seed, n_words=120):
    """Generate text that compresses about as well as prose, with no passages shared between seeds."""
    rng = random.Random(seed)
    syllables = "an ba de el fo gi ha in jo ka le mi no or pu ra se ti ul ve".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_random_text(seed, n_words):
    rng = random.Random(seed)
    alphabet = string.ascii_letters + string.digits + "+/-_=:;"
    return " ".join("".join(rng.choices(alphabet, k=30)) for _ in range(n_words))


def replace_words(text, *positions, word="changed"):
    words = text.split(" ")
    for position in positions:
        words[position] = word
    return " ".join(words)


def make_corpus(rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    return make_df(DOCUMENTS, rows)


def make_numbered_corpus(*texts):
    return make_corpus(list(enumerate(texts)))


def with_conflicting_columns(docs):
    edge_case_columns = {
        "a.b": create_map(lit("a"), lit(1)),
        "_1": lit(None).cast("int"),
    }
    return docs.withColumns(
        {**dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")), **edge_case_columns}
    )


def write_corpus(data_dir, rows, labels=()):
    pq.write_table(make_arrow_table(DOCUMENTS, rows), f"{data_dir}/documents.parquet")
    pq.write_table(make_arrow_table(LABELS, labels), f"{data_dir}/labels.parquet")
    return str(data_dir)


def read_corpus_rows(data_dir, *columns):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*table.to_pydict().values()))


EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web"),
    (1, prose(1), "en", "web"),
    (2, prose(1), None, "books"),
    (None, prose(1), "en", None),
    (None, prose(2), "en", "web"),
    (3, prose(3), "en", "web"),
    (3, prose(4), "de", "Web"),
    (-4, None, None, None),
    (None, None, None, None),
    (5, "", "en", "empty"),
    (6, " \t\n\x0b\x0c\r", "en", "web"),
    (7, "One", "en", "web"),
    (
        8,
        "ÉCOLE İstanbul ΟΔΟΣ é ́J̌ 漢字 🙂 a b\x1cc\x85d\x00 it's <|endoftext|>",
        "fr",
        "é",
    ),
    (9, "a#b\na#b\n\n\n  \n  \nA#B\r\na#b", "en", "🙂"),
    (10, "ha " * 300, "en", "￿"),
    (11, "x" * 3000, "en", "web"),
    (12, f"{prose(5, 300)}\nReleased under the MIT License.", "en", "books"),
    (13, replace_words(prose(5, 300), 150), "en", "books"),
    (2**62, "\n".join(prose(seed, 500) for seed in range(100, 200)), "en", "books"),
]
