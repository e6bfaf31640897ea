import os

import pytest


@pytest.fixture()
def docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows, with a column no operator knows."""
    def make(*rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "s", len(r[1] or ""), "x") for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, number string")

    return make


@pytest.fixture()
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
