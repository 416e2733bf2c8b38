"""Small synthetic test corpora. All addresses and numbers in them are fictitious."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing tion ly".split(),
    "de": "sch ein ung keit ch ü ä ver pf tz ge zu lich ö au".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть щи жи ля".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate ``num_words`` random words from the syllables of ``lang``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty or long texts, and duplicate texts/rows/ids."""
    shared_text = generate_text(1, 80, "de")
    rows = [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\n\r ", None, "a"),
        (4, "1234 5678 -- !!", "de", None),
        (5, "One", "en", None),
        (6, "Two  Words \x00 \U0001f600　 x<|endoftext|>  y", "en", "b"),
        (7, generate_text(2, 40_000), "en", "b"),
        (
            8,
            f"{generate_text(3, 60, 'de')}ä{shared_text}ö write to made.up@mail.example.com",
            "de",
            "b",
        ),
        (9, f"{generate_text(4, 60, 'de')}Ĥ{shared_text}ü", "de", "a"),
        (10, generate_text(5, 120), "en", "a"),
        (10, generate_text(5, 120), "en", "a"),
        (11, generate_text(5, 120).upper(), None, "a"),
        (12, generate_text(6, 90, "ru"), "ru", "c"),
        (12, generate_text(7, 90, "ru"), "ru", "c"),
        (None, generate_text(8, 70), "en", "a"),
        (None, generate_text(9, 70), "en", "a"),
        (-13, "ab" * 3000, "en", "a"),
        (14, f"{generate_text(10, 50)}\n" * 3, "en", "a"),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def edge_case_texts() -> list[tuple]:
    """Return the id and text of each edge-case row."""
    return [row[:2] for row in edge_case_rows()]


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
