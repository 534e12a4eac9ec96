"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ho", "la", "ni"],
    "bb": ["brück", "sch", "pf", "ung", "zer", "gät", "wö", "dr"],
    "cc": ["жи", "да", "ро", "ст", "ве", "ну", "кс", "ль"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words of one to four syllables."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS ",
    " leading space, trailing space ",
    "a b c d e f g h i j",
    "It's they'll 'quoted'. a.b,c!?d 12.5% x's.",
    "ÀÉÎ ß İstanbul ΟΔΟΣ. e\u0301 \u0301x J\u030c ﬁ\u00a0nbsp\u00a0 \u2003em\u0085next",
    "日本語の文章には空白がない" * 40,
    "emoji 😀😀 👩\u200d👩\u200d👧 end \x00 nul \x1c sep",
    "<|endoftext|> in<|endoftext|>side <|ENDOFTEXT|> <s> </s> <unk> a▁ b ▁▁ c",
    "12345 ... !!!",
    "x" * 30_000,
    generate_text(random.Random(1), 70_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows of edge-case texts, plus duplicates, an ID with two texts, and null and extreme IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    extra_rows = [
        (4, "one"),
        (4, "another text"),
        (None, "one"),
        (None, "no id"),
        (None, "no id"),
    ]
    return [*rows, *extra_rows, (-(2**63), "Two\nWORDS\t"), (2**63 - 1, "the last id")]


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()
