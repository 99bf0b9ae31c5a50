"""A small made-up corpus with odd rows, shared by the tests of the corpus operators."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, row string, count long, lot int"
WORDS = "the cell sent its report late and the mast above it fell silent for a while until dawn came up red".split()


def sentence(start: int, n: int) -> str:
    return " ".join(WORDS[(start * 7 + i * (1 + start % 5)) % len(WORDS)] + str((start * i) % 13) for i in range(n))


def rows() -> list[tuple]:
    """Rows with nulls, empty and very long texts, equal texts and columns named like internal ones."""
    texts = [sentence(i, 10 + 3 * i) for i in range(24)]
    texts += [texts[3], texts[3].replace(" ", "\n\t"), texts[3] + " ", None, "", " ", "   \n ", "one", "One", "é ü", "𝒳 <|endoftext|> </s> ▁x", "a  b\n\n c \n"]
    texts += [" ".join(sentence(i, 400) for i in range(60)), "x" * 50_000, texts[5]]
    return [(i * 3 + 1, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{min(i % 5, 3)}", None, "c", "r", None, 5) for i, t in enumerate(texts)]


def frame(spark, data=None, partitions=3):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(partitions)
