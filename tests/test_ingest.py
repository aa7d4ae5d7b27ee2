import pandas as pd
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException

from chunkwell.jobs.citations import add_pages, write_page_spans
from chunkwell.jobs.ingest import report_skipped_files
from chunkwell.operators.chunking import Chunking
from chunkwell.operators.extraction import extract_text
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.listing import list_files
from chunkwell.sources.pdf_folder import PdfFolder, list_folder, read_pdf_folder
from chunkwell.sources.pdf_pages import UnreadablePdfError, read_plain_pdf
from tests import samples
from tests.comparing import collect_sorted_tuples
from tests.samples import make_pdf

PAGES = [["one (1) \\ é", "“two”"], [], ["three\u00a0%%EOF"]]
PAGE_TEXTS = ["\n".join(lines) for lines in PAGES]


@pytest.fixture
def pdf_dir(tmp_path):
    folder = tmp_path / "my [pdfs] 100% é+#"
    included = ["a.pdf", "b c.pdf", "é#1.pdf", "b%20c.pdf"]
    excluded = [
        "U.PDF",
        "n.txt",
        "_h.pdf",
        "_a=b.pdf",
        ".d.pdf",
        "sub/s.pdf",
        "year=2024/p.pdf",
    ]
    files = dict.fromkeys(included + excluded, make_pdf([["one"], ["two"]]))
    # The corrupt and empty files are synthetic test cases.
    for name, content in (
        files | {"zero.pdf": b"", "bad.pdf": b"<html>", "blank.pdf": make_pdf([[]])}
    ).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


@pytest.mark.parametrize("deflate", [False, True])
def test_pages_are_read_in_tree_order(deflate):
    assert read_plain_pdf(make_pdf(PAGES, deflate)) == PAGE_TEXTS


# All of these corruption cases are synthetic.
@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"<html>", "not a PDF"),
        (make_pdf(PAGES)[:-7], "cut off"),
        (make_pdf(PAGES, trailer=b"/Encrypt 3 0 R"), "encrypted"),
        (make_pdf(PAGES).replace(b"[9 0 R", b"[0 0 R"), "missing"),
        (make_pdf(PAGES).replace(b"[9 0 R", b"[2 0 R"), "not a page"),
        (make_pdf(PAGES).replace(b"/Length 18", b"/Length 11"), "length"),
        (
            make_pdf(PAGES, deflate=True).replace(b"FlateDecode", b"OtherDecode"),
            "unknown filter",
        ),
        (make_pdf([["abc"]]).replace(b"(abc) Tj", b"[(a)] TJ"), "full reader"),
        (make_pdf([["first", "abc"]]).replace(b"(abc) Tj", b"(abcd) '"), "full reader"),
        (make_pdf([["first", "abc"]]).replace(b"(abc) Tj", b'1 2 (a)"'), "full reader"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_unreadable_pdf_raises_with_reason(content, reason):
    with pytest.raises(UnreadablePdfError, match=reason):
        read_plain_pdf(content)


def test_read_pdf_folder_filters_by_file_name(spark, pdf_dir):
    names = ["a.pdf", "b c.pdf", "b%20c.pdf", "bad.pdf", "blank.pdf", "é#1.pdf"]
    expected = [
        (f"file:{pdf_dir / name}", (pdf_dir / name).read_bytes()) for name in names
    ]
    assert collect_sorted_tuples(read_pdf_folder(spark, str(pdf_dir))) == expected


def test_files_in_subfolders_are_not_opened(spark, pdf_dir):
    (pdf_dir / "sub" / "large.pdf").write_bytes(bytes(10_000))
    size_limited_session = spark.newSession()
    size_limited_session.conf.set("spark.sql.sources.binaryFile.maxLength", "5000")
    assert len(read_pdf_folder(size_limited_session, str(pdf_dir)).collect()) == 6


def test_rejects_locale_that_cannot_encode_file_names(spark, pdf_dir, monkeypatch):
    monkeypatch.setattr(
        "chunkwell.sources.pdf_folder.file_name_encoding",
        lambda session: "ANSI_X3.4-1968",
    )
    with pytest.raises(ValueError, match="locale"):
        read_pdf_folder(spark, str(pdf_dir))
    read_pdf_folder(spark, str(pdf_dir / "sub"))


def test_lists_all_files_on_executors_not_driver(spark, pdf_dir, monkeypatch):
    (pdf_dir / "sub" / "_deep" / ".deeper").mkdir(parents=True)
    (pdf_dir / "sub" / "_deep" / "a:b.pdf").touch()
    files = [
        (f"file:{path}", path.stat()) for path in pdf_dir.rglob("*") if path.is_file()
    ]
    monkeypatch.delattr(type(spark), "createDataFrame")
    listing_df = list_files(spark, str(pdf_dir)).selectExpr(
        "path", "length", "unix_micros(modified_at) micros"
    )
    assert collect_sorted_tuples(listing_df) == sorted(
        (path, stat.st_size, stat.st_mtime_ns // 1_000) for path, stat in files
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        list_files(spark, str(pdf_dir / "missing"))


def test_lists_and_reads_custom_filesystem_through_connector(spark, pdf_dir):
    # The URI scheme and bucket are fictitious.
    local_root = str(pdf_dir)
    source = PdfFolder(
        spark, "archive://bucket/", lambda root: (LocalFileSystem(), local_root)
    )
    versions = source.versions()
    (pdf_dir / "a.pdf").unlink()
    contents = dict(source.read(versions).collect())
    assert len(contents) == 6 and contents["archive://bucket/a.pdf"] is None
    assert contents["archive://bucket/é#1.pdf"] == (pdf_dir / "é#1.pdf").read_bytes()
    assert source.everything().count() == 13


def test_reports_files_without_chunks(spark, pdf_dir, tmp_path):
    report = report_skipped_files(
        list_folder(spark, str(pdf_dir)), f"file:{pdf_dir}", str(tmp_path / "lost")
    )
    sizes = [path.stat().st_size for path in pdf_dir.rglob("*") if path.is_file()]
    assert tuple(report.selectExpr("sum(file_count)", "sum(total_bytes)").first()) == (
        len(sizes),
        sum(sizes),
    )
    skipped_files = collect_sorted_tuples(
        BucketedTable(spark, str(tmp_path / "lost")).read()
    )
    outcomes = {
        path.removeprefix(f"file:{pdf_dir}/"): rest for path, *rest in skipped_files
    }
    assert outcomes["bad.pdf"][0] == "unreadable" and outcomes["bad.pdf"][1]
    assert (outcomes["blank.pdf"], outcomes["U.PDF"]) == (
        ["no_text", None],
        ["skipped", None],
    )
    assert (
        outcomes["_h.pdf"]
        == outcomes[".d.pdf"]
        == outcomes["zero.pdf"]
        == ["skipped", None]
    )
    assert "a.pdf" not in outcomes


def test_add_pages_joins_page_spans_to_hits(spark, tmp_path):
    (tmp_path / "paper.pdf").write_bytes(
        make_pdf([[], ["a b", "a"], [], ["b"], ["a b"], []])
    )
    spans = write_page_spans(
        spark, str(tmp_path), str(tmp_path / "pages"), chunking=Chunking(2, 0)
    )
    hits = spans.select("chunk_id", "id").union(spark.sql("VALUES (4, 'unknown:1')"))
    actual = collect_sorted_tuples(
        add_pages(hits, str(tmp_path / "pages")), "chunk_id", "first_page", "last_page"
    )
    assert actual == [(1, 2, 2), (2, 2, 4), (3, 5, 5), (4, None, None)]


def test_custom_readers_are_tried_in_order(spark):
    def ascii_pages(content):
        return content.decode("ascii").split("|")

    def utf8_pages(content):
        return content.decode().split("|")

    contents = [b"one|two", "é".encode(), b"\xff"]
    files = samples.make_dataframe(
        spark,
        "pdf_files",
        [(str(n), samples.timestamp_at(0), data) for n, data in enumerate(contents)],
    )
    assert collect_sorted_tuples(
        extract_text(files, [ascii_pages, utf8_pages]),
        "path",
        "raw_text",
        "page_count",
        "reader",
    ) == [
        ("0", "one\ntwo", 2, "ascii_pages"),
        ("1", "é", 1, "utf8_pages"),
        ("2", "", None, None),
    ]


def test_missing_reader_dependency_fails_job(spark):
    def read_with_missing_dependency(content):
        raise ModuleNotFoundError("no such reader")

    files = samples.make_dataframe(
        spark, "pdf_files", [("a", samples.timestamp_at(0), b"%PDF-")]
    )
    with pytest.raises(PythonException, match="no such reader"):
        extract_text(files, [read_with_missing_dependency]).collect()
