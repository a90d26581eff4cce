"""End-to-end pipeline tests on the sample corpus, with an injected test case for each stage."""

from pyspark.sql.functions import col

from corpus_pipeline import run
from holdshelf.llm.cli import main
from holdshelf.llm.pieces import decode_pieces
from holdshelf.llm.queries import read_table, token_counts
from tests.llm.texts import prose
from tests.support.compare import assert_same_rows, values


def test_pipeline_handles_injected_cases_and_keeps_clean_documents(
    spark, sample, table, piece_model, tmp_path
):
    benchmark_text = read_table(spark, sample, "benchmark").sort("item_id").first().text
    clean_text = prose(1, 3_000)
    long_text = prose(2, 3_000)
    # The corrupted text and the email address are synthetic.
    cases = {
        -9: (clean_text, clean_text),
        -8: (prose(3, 200).upper().replace(" ", "!! "), None),
        -7: (clean_text, None),
        -6: (f"{clean_text} Anon.", None),
        -5: (f"{prose(4, 100)} {benchmark_text}", None),
        -4: (f"{long_text}\n{benchmark_text}", f"{long_text}\n."),
        -3: (
            f"{prose(5, 200)} On ann@example.org then.",
            f"{prose(5, 200)} On <EMAIL> then.",
        ),
        -2: (None, None),
    }
    injected_docs = table((doc_id, text) for doc_id, (text, _) in cases.items())
    for name in ("documents", "labels", "benchmark"):
        df = read_table(spark, sample, name)
        df = (
            df.unionByName(injected_docs, allowMissingColumns=True)
            if name == "documents"
            else df
        )
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    encoded = run(spark, str(tmp_path))
    decoded = encoded.withColumn("text", decode_pieces(col("piece_ids"), piece_model))
    texts = dict(values(decoded, "doc_id", "text"))
    assert {n: texts.get(n) for n in cases} == {
        n: expected for n, (_, expected) in cases.items()
    }
    assert decoded.filter("NOT lossless OR n_chars != length(text)").isEmpty()
    assert len(texts) > 0.7 * read_table(spark, sample, "documents").count()


def test_cli_runs_selected_job_and_writes_output(spark, sample, tmp_path):
    output = f"{tmp_path}/counts"
    main(
        run, token_counts, argv=["token_counts", "--source", sample, "--output", output]
    )
    assert_same_rows(spark.read.parquet(output), token_counts(spark, sample))
