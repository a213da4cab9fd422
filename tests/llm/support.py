"""Helpers for building small test corpora. All texts and pages are synthetic."""

import random

from eventloom.llm.tables import DOCUMENT_COLUMNS, PAGE_COLUMNS
from tests.support import create_df

SYLLABLES = {
    "north": "ka ki ko tak tik lai nen ssa uu".split(),
    "south": "ba bel dro gri mo por vez zha ão".split(),
    "east": "да ми ро жу чек лов сты".split(),
}


def prose(seed, words=120, language="north"):
    """Generate deterministic sentences of synthetic words, separated by spaces or newlines."""
    rng = random.Random(f"{language}{seed}")
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_document(doc_id, text, lang="north", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_numbered_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_documents_df(spark, rows):
    return create_df(spark, rows, DOCUMENT_COLUMNS)


def make_pages_df(spark, rows):
    """Create a pages DataFrame from (id, url, html) tuples."""
    return create_df(
        spark, [dict(zip(PAGE_COLUMNS, row)) for row in rows], PAGE_COLUMNS
    )


def make_edge_case_documents():
    """Return documents with nulls in every column, empty and very long texts, unusual characters, ties and duplicates."""
    texts = [
        *(
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "Two Words",
            "1234 5678 !!",
            "x" * 50_000,
            prose(0, 60_000),
        ),
        "ÉCOLE École\xa0a\x1cb\x85c \0 😀 ｗｉｄｅ é İ ß",
        "same line\nsame line\r\nsame line\n\n\n \n \nother # $5 <b>",
        "again " * 9,
        *(prose(seed) for seed in range(1, 12)),
    ]
    return [
        *make_numbered_documents(texts),
        *[make_document(100, prose(1))] * 3,
        make_document(100, prose(50)),
        make_document(None, prose(2)),
        make_document(None, prose(51)),
        make_document(-(2**63), prose(52, language="south"), lang="south", source=None),
        make_document(2**63 - 1, prose(53), lang=None, source=""),
        dict.fromkeys(DOCUMENT_COLUMNS),
    ]


def tokenize_on_whitespace(text):
    return [word.decode() for word in (text or "").encode().split()]
