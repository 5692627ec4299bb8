"""Small test corpora. All texts and languages are synthetic."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi nu ta the".split(),
    "bb": "sch ber ung ö zu ein".split(),
    "cc": "ど こ ま で も な".split(),
}
# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    doc row key size length score spans kept verdict counts shard copies chance fingerprint id_hash
    text_hash n_words n_lines dropped sequence_id offset bytes held_out host path _salt odd.`name
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words, seed=0, lang="aa"):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def make_doc(doc_id, text, lang="aa", source="web"):
    values = (doc_id, text, lang, source, None if text is None else len(text))
    return dict(zip(DOCUMENT_SCHEMA.names, values, strict=True))


def make_docs(*texts):
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]


def documents(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def edge_case_documents():
    """Return documents that cover edge cases.

    Includes nulls, empty and very long texts, unusual characters, and duplicate text, rows and ids.
    """
    line = generate_text(12, seed=1)
    passage = generate_text(120, seed=2)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\n\n",
        "one",
        "Two WORDS",
        "12345 ... ###",
        "É\u00a0é\u2003İ \x00\x1c \U0001f600\u0085ß  it's <|endoftext|>\r\nend ",
        "x" * 3000,
        "ab " * 900,
        generate_text(30_000, seed=3),
        passage,
        passage.upper(),
        passage + " more",
        *[
            f"{generate_text(60, seed=n)}\n  {line.title()}\t\n{passage[n:]}"
            for n in range(10, 18)
        ],
    ]
    rows = [
        make_doc(n, text, source=(None, "web", "Wiki", "")[n % 4])
        for n, text in enumerate(texts)
    ]
    rows += [
        make_doc(100 + n, generate_text(70, n, lang), lang)
        for n, lang in enumerate(["bb", "cc"] * 4)
    ]
    duplicate_doc = make_doc(200, f"{generate_text(90, seed=4)}\n{line}")
    return [
        *rows,
        duplicate_doc,
        duplicate_doc,
        make_doc(200, generate_text(55, seed=5)),
        make_doc(None, f"{line}\n{generate_text(80, seed=6)}", None),
        make_doc(None, None, None, None),
        make_doc(-(2**63), "least id"),
        make_doc(2**63 - 1, "greatest id"),
    ]


def write_table(directory, name, rows, schema):
    """Write a Parquet table with `CONFLICTING_COLUMNS` appended to its schema."""
    table = pa.Table.from_pylist(rows, schema)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["in the way"] * len(rows), pa.string())
        )
    pq.write_table(table, f"{directory}/{name}.parquet")
    return str(directory)


def read_table(directory, name="documents"):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def to_multiset(df, *columns):
    """Collect the given columns of a DataFrame as a multiset of tuples."""
    return Counter(
        tuple(row[name] for name in columns) for row in df.toArrow().to_pylist()
    )
