"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "12 34 !?",
    "\x00\x00",
    "\N{GRINNING FACE} İstanbul ǅ 日本語",
    "a\r\nb\n\n",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = "key count score size node place tokens lines positions variant doc label shingle rank kept spans".split()


def documents(spark, texts: Iterable, extra_rows: Iterable[tuple] = ()) -> DataFrame:
    """Build a repartitioned DataFrame of ``texts`` (IDs from 0) and (ID, text) ``extra_rows``, plus clashing columns."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", [*enumerate(texts), *extra_rows])
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns({name: lit(name) for name in CLASHING_COLUMNS})


class TextGenerator(random.Random):
    """Generates random words from syllables."""

    def words(
        self,
        num_words: int,
        syllables: str = "ba de ki lo mu na pe ri so tu",
        max_syllables: int = 4,
    ) -> list[str]:
        return [
            "".join(self.choices(syllables.split(), k=self.randint(1, max_syllables)))
            for _ in range(num_words)
        ]

    def text(self, num_words: int, *word_options) -> str:
        return " ".join(self.words(num_words, *word_options))

    def edited(self, text: str, num_edits: int, *word_options) -> str:
        """Return the text with random words replaced, inserted or deleted."""
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words) + 1)
            words[index : index + self.randint(0, 1)] = self.words(
                self.randint(0, 1), *word_options
            )
        return " ".join(words)


def get_component_min_ids(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def spy_on_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a module's function and return a list that records the row count of each DataFrame it returns."""
    row_counts = []
    original_func = getattr(module, func_name)

    def record_row_count(*args):
        df = original_func(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(module, func_name, record_row_count)
    return row_counts
