"""Small synthetic corpora and pure-Python reference implementations for the LLM tests."""

import random

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row identity kept digest content node columns words block ids guess spans changed text_hash "
    "group left shared page host path rendered end space decoded score start offset"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a  ",
    "b",
    "It's  we'll\n\nTHEY'RE 12,345.6 -- done. ",
    "tab\tend \x1c\x85 no\xa0break \u3000wide \u2028line",
    "ΟΔΟΣ İstanbul ǅ straße e\u0301 \u0301x ﬁn",
    "日本語のテキスト、句読点。 😀👩\u200d🚀 \ufeffbom\x00nul",
    "a  <|endoftext|> b<|endoftext|>c <|startoftext|>. <|ENDOFTEXT|>",
    "x" * 30_000,
    "long text, of many words. " * 20_000,
]


def make_edge_case_documents():
    """Return edge-case documents followed by a duplicate row, a duplicate id and null ids."""
    extra_rows = [
        (100, "same row"),
        (100, "same row"),
        (100, "same id"),
        (None, "no id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows, (None, None)]


def generate_random_strings(count, fragments, max_fragments=40, seed=0):
    """Generate random strings, each made of fewer than ``max_fragments`` fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def generate_tokenizer_inputs(count):
    fragments = [
        *"  ab.,'sT1\n\té中\xa0<",
        "'re",
        "<|endoftext|>",
        "\u0301",
        "\u2003",
        "Σ",
    ]
    return list(enumerate(generate_random_strings(count, fragments), 1000))


def table(spark, data, schema=DOCUMENTS_SCHEMA):
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    df = make_df(spark, schema, data).repartition(3)
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def min_id_per_component(ids, edges):
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    parent = list(range(len(ids)))

    def find_root(row):
        while parent[row] != row:
            parent[row] = row = parent[parent[row]]
        return row

    for src, dst in edges:
        parent[find_root(src)] = find_root(dst)
    components = {}
    for row, row_id in enumerate(ids):
        components.setdefault(find_root(row), []).extend(
            [] if row_id is None else [row_id]
        )
    min_ids = {
        root: min(member_ids, default=None) for root, member_ids in components.items()
    }
    return [min_ids[find_root(row)] for row in range(len(ids))]


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
