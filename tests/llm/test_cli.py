"""End-to-end tests for the corpus CLI with Parquet input and output. Pages, chats and credentials are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boltgrid.llm.cli import main
from tests.llm.corpus import generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command on rows and reads its output. Extra tables are passed as ``--name=path``."""

    def write_parquet(name, rows):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / name)
        return str(tmp_path / name)

    def run_command(command, rows, *options, **tables):
        table_args = [
            f"--{name}={write_parquet(name, table_rows)}"
            for name, table_rows in tables.items()
        ]
        main(
            [
                command,
                write_parquet("input", rows),
                str(tmp_path / "output"),
                *options,
                *table_args,
            ]
        )
        return pq.read_table(tmp_path / "output").to_pylist()

    return run_command


def make_documents(*texts):
    return [
        {"doc_id": n, "text": text, "source": f"s{n}", "size": "own"}
        for n, text in enumerate(texts)
    ]


def test_filter_urls_drops_blocked_pages_and_preserves_columns(run):
    pages = [
        {"url": url, "verdict": "own"}
        for url in ("https://a.example.net/x", "https://example.org/x")
    ]
    assert (
        run(
            "filter-urls",
            pages,
            rules=[{"host": "example.net", "path": "/", "verdict": "block"}],
        )
        == pages[1:]
    )


def test_strip_boilerplate_extracts_page_content(run):
    pages = [
        {"url": f"https://example.org/{n}", "html": f"<nav>Home</nav><p>Story {n}</p>"}
        for n in range(3)
    ]
    assert run("strip-boilerplate", pages) == [
        {"url": pages[n]["url"], "text": f"Story {n}"} for n in range(3)
    ]


def test_keep_languages_trains_on_separate_table(run):
    docs = make_documents("kanito kukina", "人人生而自由")
    labelled = [
        {"lang": "ka", "text": text}
        for text in ("kanito kukina toka", "kukina nato kanito")
    ]
    assert run("keep-languages", docs, labelled=labelled) == docs[:1]


def test_drop_copies_deduplicates_and_does_not_overwrite_output(run, tmp_path):
    docs = make_documents("same", "same", "other")
    assert run("drop-copies", docs, "--keep=largest") == docs[1:]
    with pytest.raises(FileExistsError):
        run("drop-copies", docs)
    assert pq.read_table(tmp_path / "output").to_pylist() == docs[1:]


def test_drop_near_copies_removes_near_duplicates(run):
    docs = make_documents(
        generate_text(100, 1), generate_text(100, 2), generate_text(100, 1) + " more"
    )
    assert run("drop-near-copies", docs) == docs[:2]


def test_decontaminate_drops_documents_containing_benchmark_items(run):
    docs = make_documents(
        generate_text(100, 1), f"{generate_text(100, 2)} {generate_text(15, 3)}"
    )
    assert (
        run(
            "decontaminate",
            docs,
            benchmark=[{"item_id": 1, "text": generate_text(15, 3)}],
        )
        == docs[:1]
    )


def test_mix_upsamples_sources_by_weight(run):
    docs = make_documents("a b", "c d")
    weights = [{"source": "s0", "weight": 3}, {"source": "s1", "weight": 1}]
    assert run("mix", docs, "--total-share=2", weights=weights) == [docs[0]] * 3 + [
        docs[1]
    ]


def test_shard_writes_one_file_per_shard_within_size_limit(run, tmp_path):
    rows = run("shard", make_documents(*["ten bytes."] * 12), "--max-bytes=40")
    assert sorted(row["doc_id"] for row in rows) == list(range(12))
    files = list((tmp_path / "output").glob("shard_id=*/*.parquet"))
    assert len(files) == len({row["shard_id"] for row in rows})
    assert all(pq.read_metadata(file).num_rows <= 4 for file in files)


def test_scan_secrets_reports_only_documents_with_secrets(run):
    [finding] = run(
        "scan-secrets", make_documents("nothing here", "password=made-up-value")
    )
    assert (finding["doc_id"], [span["kind"] for span in finding["spans"]]) == (
        1,
        ["assign"],
    )


@pytest.mark.parametrize(
    "place", [{"turn": 0}, {"message_id": 1, "parent_id": 0, "score": 1.0}]
)
def test_format_chats_detects_turn_or_tree_schema(run, place):
    [chat] = run(
        "format-chats", [{"conv_id": 1, "role": "user", "text": "Hi", **place}]
    )
    assert chat["formatted"] == "<|im_start|>user\nHi<|im_end|>\n"
