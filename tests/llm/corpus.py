"""Test data builders. All texts, languages and insults here are synthetic."""

import random
import re

from tillbook.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.pretokens import tokenizer_path
from tillbook.session import create_literal_df

SYLLABLES = {
    "north": "sk vor th ang ul rik ho bj ør".split(),
    "south": "la mi co ñe ra to qui bel za".split(),
    "east": "ми ра ко сто ве ду жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's they'll I'VE 'tis x's's  two  spaces\n\nand lines\n\n",
    "end<|endoftext|>start  <|endoftext|> <|endoftext| <|startoftext|>\n\n<|endoftext|>",
    "no\u00a0break \u00a0 wide\u2003\u2003 \u3000space\x85 and \x1c\x1f\x00 controls",
    "ΟΔΟΣ İstanbul straße e\u0301 é <\u0338 ǅ 1234 ٣٤ ½ 3.14,15",
    "这是没有空格的文字。😀👩\u200d👩\u200d👧 \U000323b0\U00010940",
    "-" * 700 + "a" * 900 + " " * 600 + "\n" * 301 + "z",
]
LONG_TEXT = " ".join(f"word{i % 977}." for i in range(70_000))


def byte_tokenizer():
    return tokenizer_path(BYTE_TOKENIZER)


def word_tokenizer():
    return tokenizer_path(WORD_TOKENIZER)


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0d]+", lowered)


def create_documents_df(spark, texts, ids=None):
    return create_literal_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def collect_by_id(df, *columns):
    """Map each id (the first column) to the requested column's value, or to a tuple for multiple columns."""
    rows = df.select(df.columns[0], *columns).collect()
    return {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
