import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_dir, generate_text, read_rows


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, tiny_dir) -> str:
    """Build a corpus from the smallest sample tables, with edge-case rows appended to each."""

    def read_sample(table: str, *columns: str) -> list[tuple]:
        return read_rows(tiny_dir, table, *columns)

    edge_case_items = [
        (900, None),
        (901, "?!"),
        (902, "two, words"),
        (None, generate_text(10, 12)),
        (903, "ONE"),
    ]
    edge_case_pages = [
        (900, None, None),
        (901, "u", ""),
        (901, "u", ""),
        (None, "u", "é" * 300_000),
    ]
    return make_corpus_dir(
        tmp_path_factory.mktemp("corpus"),
        documents=read_sample(
            "documents", "doc_id", "text", "lang", "source", "n_chars"
        )
        + EDGE_CASE_TEXTS,
        benchmark=read_sample("benchmark", "item_id", "text")
        + edge_case_items
        + edge_case_items,
        labels=[
            *read_sample("labels", "doc_id", "quality"),
            (None, 1),
            (1, None),
            (2, 7),
            (-11, 0),
        ],
        pages=read_sample("pages", "page_id", "url", "html") + edge_case_pages,
    )
