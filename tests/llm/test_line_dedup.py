from snapshot_panel.llm.line_dedup import drop_shared_lines

ROWS = [
    (1, "Menu\nfirst  text\n menu "),
    (2, "MENU\t\nsecond"),
    (3, "menu"),
    (4, None),
    (5, ""),
    (5, "menu\n\nÉté\n"),
    (None, "été\nlast"),
]


def cut(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as line", "1 as lost", "2 as id")
    return [(r.doc.doc_id, r.doc.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs, **options).collect()]


def test_lines_in_enough_documents_go(spark):
    assert sorted(cut(spark, ROWS, min_docs=4), key=str) == sorted(
        [
            (1, "first  text", 3, 2),
            (2, "second", 2, 1),
            (3, "", 1, 1),
            (4, None, 1, 0),
            (5, "", 1, 0),
            (5, "\nÉté\n", 4, 1),
            (None, "été\nlast", 2, 0),
        ],
        key=str,
    )


def test_a_line_repeated_in_one_document_counts_once(spark):
    assert cut(spark, [(1, "a\na\na"), (1, "a"), (2, "b")], min_docs=2) == [(1, "a\na\na", 3, 0), (1, "a", 1, 0), (2, "b", 1, 0)]


def test_empty_lines_stay_unless_asked_for(spark):
    rows = [(k, f"\n{k}") for k in range(3)]
    assert {r[1] for r in cut(spark, rows, min_docs=2)} == {"\n0", "\n1", "\n2"}
    assert {r[1] for r in cut(spark, rows, min_docs=2, min_chars=0)} == {"0", "1", "2"}


def test_no_documents(spark):
    assert cut(spark, []) == []
