import pytest


@pytest.fixture
def docs(spark):
    """Made-up documents with missing, empty, wordless, repeated and clashing values."""
    base = " ".join(f"word{i % 97}x{i % 13}" for i in range(300))
    texts = [None, "", " \n ", base, base, base + " more", "one", "one", "ein Satz mit \"Zitat\"\nzweite Zeile", "x" * 50_000]
    rows = [(i, t, "en" if i % 2 else None, None, None, "clash") for i, t in enumerate(texts)] + [(None, base, None, "s", 1, "clash"), (3, base, "en", "s", 1, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
