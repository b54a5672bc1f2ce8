"""Command-line entry points for the extraction jobs.

Each command reads the capture tables under ``--captures``, runs one job with
the thresholds given as options, writes the result under ``--out`` and prints a
short report.  Example::

    python -m reviewlake.cli video-comments --captures /data/captures --out /data/out/comments
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reviewlake.session import cut_lineage, tune
from reviewlake.sources import csv as csv_io
from reviewlake.sources.tables import read_table


def _spark() -> SparkSession:
    return tune(SparkSession.builder.appName("reviewlake").getOrCreate())


def thread_rows(args) -> None:
    from reviewlake.plans import threads
    from reviewlake.sources import threads as th

    spark = _spark()
    caps = read_table(spark, args.captures, "thread_captures")
    walk = th.walk_captures(caps).persist()
    rows = th.thread_rows_from(walk).orderBy("capture_seq", "pos")
    wrote = csv_io.write_csv_with_bom(rows.drop("capture_seq", "pos"), f"{args.out}/rows")
    quarantine = threads.outcomes_of(caps, walk).where(~F.col("succeeded"))
    quarantine.write.mode("overwrite").parquet(f"{args.out}/quarantine")
    counts = threads.type_counts_of(rows).first()
    print(f"rows: {counts.total_rows} (posts {counts.post_rows}, comments {counts.comment_rows}); written: {wrote}")
    for r in threads.posts_per_subreddit_of(rows).collect():
        print(f"  r/{r.subreddit}: {r.posts}")
    for r in threads.top_posts_of(rows).collect():
        print(f"  {r.rank}. {r.summary_line}")


def video_comments(args) -> None:
    from reviewlake.plans import videos

    spark = _spark()
    pages = read_table(spark, args.captures, "video_comment_pages")
    listed = csv_io.read_csv(spark, args.approved, read_table(spark, args.captures, "approved_videos").schema) if args.approved else read_table(spark, args.captures, "approved_videos")
    comments = videos.collect_comments(pages, listed, args.quota, args.min_words)
    wrote = csv_io.write_csv(comments, f"{args.out}/comments")
    f = videos.funnel_of(pages, listed, args.quota, args.min_words).agg(
        F.sum("scraped"), F.sum("junk_removed"), F.sum("saved")
    ).first()
    print(f"scraped {f[0]}, junk removed {f[1]}, saved {f[2]}; written: {wrote}")


def video_list(args) -> None:
    from reviewlake.plans import videos

    spark = _spark()
    listed = videos.read_list(spark, args.edited) if args.edited else read_table(spark, args.captures, "approved_videos")
    searches = read_table(spark, args.captures, "video_search_captures")
    videos.write_list(videos.updated_list(listed, searches, args.after_seq), f"{args.out}/video_list")


def dataset(args) -> None:
    from reviewlake.plans import datasets

    datasets.preprocessed_dataset(_spark(), args.captures).write.mode("overwrite").partitionBy("split").parquet(f"{args.out}/dataset")


def label_sheet(args) -> None:
    from reviewlake.plans import datasets

    csv_io.write_csv_with_bom(datasets.hand_label_sheet(_spark(), args.captures), f"{args.out}/label_sheet")


def star_reviews(args) -> None:
    from reviewlake.plans import star_reviews as sr

    spark = _spark()
    pages = read_table(spark, args.captures, "star_review_pages")
    if args.company:
        pages = pages.where(F.col("company") == args.company)
    reviews = sr.extract_reviews(pages, args.min_chars, args.cap)
    wrote = csv_io.write_csv(reviews, f"{args.out}/star_reviews")
    print(f"saved {reviews.count()} reviews; written: {wrote}")


def answer_rows(args) -> None:
    from reviewlake.plans import answers

    spark = _spark()
    pages = read_table(spark, args.captures, "answer_pages")
    if args.company:
        pages = pages.where(F.col("company") == args.company)
    rows = answers.extract_answers(pages, tuple(args.ad_marker))
    wrote = csv_io.write_csv(rows.drop("raw_date", "capture_seq", "pos"), f"{args.out}/answers")
    print(f"saved {rows.count()} answers; written: {wrote}")


def pros_cons_reviews(args) -> None:
    from reviewlake.plans import pros_cons

    spark = _spark()
    pages = read_table(spark, args.captures, "pros_cons_pages")
    if args.company:
        pages = pages.where(F.col("company") == args.company)
    reviews = pros_cons.extract_reviews(pages, args.min_words)
    try:
        written = csv_io.read_csv(spark, f"{args.out}/pros_cons_reviews", reviews.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        written = spark.createDataFrame([], reviews.schema)  # the first run
    # The result depends on what is written, so it is fixed before more is.
    reviews = cut_lineage(pros_cons.resume_from_written(reviews, written, args.target))
    wrote = csv_io.append_csv(reviews, f"{args.out}/pros_cons_reviews")
    print(f"appended {reviews.count()} reviews; written: {wrote}")


def update_corpus(args) -> None:
    from reviewlake.plans import corpus

    spark = _spark()
    captures = {table: read_table(spark, args.captures, table) for table in corpus.REVIEW_SOURCES}
    approved = read_table(spark, args.captures, "approved_videos")
    for table, buckets in corpus.update_corpus(spark, f"{args.out}/corpus", captures, approved, args.buckets).items():
        print(f"{table}: {len(buckets)} buckets written")


def merge_threads(args) -> None:
    from reviewlake.plans import threads

    spark = _spark()
    captures = read_table(spark, args.captures, "thread_captures")
    buckets = threads.merge_thread_items(spark, f"{args.out}/threads", captures, args.buckets)
    print(f"thread_captures: {len(buckets)} buckets written")


def score(args) -> None:
    from reviewlake.plans import models

    scores = models.score_reviews(_spark(), args.captures, args.model, f"{args.out}/scores")
    for r in scores.groupBy("prediction").count().orderBy("prediction").collect():
        print(f"{r.prediction}: {r['count']}")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="reviewlake")
    sub = p.add_subparsers(dest="command", required=True)

    def command(name, fn):
        c = sub.add_parser(name)
        c.add_argument("--captures", required=True, help="folder holding the capture tables")
        c.add_argument("--out", required=True, help="output folder")
        c.set_defaults(fn=fn)
        return c

    command("thread-rows", thread_rows)
    c = command("video-comments", video_comments)
    c.add_argument("--approved", help="curated list as a headed CSV (default: the approved_videos table)")
    c.add_argument("--quota", type=int, default=200)
    c.add_argument("--min-words", type=int, default=5)
    c = command("video-list", video_list)
    c.add_argument("--edited", help="edited list as a headed CSV (default: the approved_videos table)")
    c.add_argument("--after-seq", type=int, help="only searches captured later add videos")
    command("dataset", dataset)
    command("label-sheet", label_sheet)
    c = command("star-reviews", star_reviews)
    c.add_argument("--company")
    c.add_argument("--min-chars", type=int, default=100)
    c.add_argument("--cap", type=int, default=5000)
    c = command("answers", answer_rows)
    c.add_argument("--company")
    c.add_argument("--ad-marker", action="append", default=None)
    c = command("pros-cons", pros_cons_reviews)
    c.add_argument("--company")
    c.add_argument("--min-words", type=int, default=15)
    c.add_argument("--target", type=int, default=5000)
    for name, fn in [("update-corpus", update_corpus), ("merge-threads", merge_threads)]:
        command(name, fn).add_argument("--buckets", type=int, default=256, help="folders that a new table is dealt to")
    c = command("score", score)
    c.add_argument("--model", required=True, help="folder of a saved naive Bayes model")
    args = p.parse_args(argv)
    if getattr(args, "ad_marker", "unset") is None:
        from reviewlake.plans.answers import AD_MARKERS

        args.ad_marker = list(AD_MARKERS)
    args.fn(args)


if __name__ == "__main__":
    main()
