"""Tests for inferring a catalog's date formats. The invalid dates are synthetic."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from scarpline.operators.date_formats import infer_formats
from scarpline.plans.catalog import clean_events, infer_event_dates
from scarpline.statements import load_statement
from tests.awkward_tables import STUDY_REGION
from tests.compare import assert_matches_sql, collect_sorted_rows

PARSEABLE_DATES = {
    "2020-07-31T13:05:00": ("Y-M-D", datetime(2020, 7, 31, 13, 5)),
    " 2021/3/14 02:30 ": ("Y/M/D", datetime(2021, 3, 14, 2, 30)),
    "31.7.2020 12:00 AM": ("D.M.Y", datetime(2020, 7, 31)),
    "29.02.2020 12:00:01 PM": ("D.M.Y", datetime(2020, 2, 29, 12, 0, 1)),
    "7.31.2020": ("M.D.Y", datetime(2020, 7, 31)),
    "3.7.2020T01:05 PM": ("D.M.Y", datetime(2020, 7, 3, 13, 5)),
    "5.5.2020": ("D.M.Y", datetime(2020, 5, 5)),
    "13/1/2020": ("D/M/Y", datetime(2020, 1, 13)),
    "1/13/2020": ("M/D/Y", datetime(2020, 1, 13)),
    "3/7/2020": ("M/D/Y", datetime(2020, 3, 7)),
    "03-07-2020": ("M-D-Y", datetime(2020, 3, 7)),
}
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        "soon",
        "2020-07",
        "2020-31-07",
        "29/02/2021",
        "13/13/2020",
        "1/2/20",
        "1/2-2020",
    ),
    *(
        "0000-01-01",
        "2020-1-2020",
        "002-1-2020",
        "2020-07-31\n",
        "\t1/2/2020",
        "٣/٧/2020",
    ),
    *("31/7/2020 24:00", "31/7/2020 00:10 AM", "31/7/2020 13:00 PM", "31/7/2020 1:05"),
    *(
        "31/7/2020  10:00",
        "31/7/2020 10:60",
        "31/7/2020 10:00:60",
        "31/7/2020 10:00 pm",
    ),
]


def test_infers_format_per_separator_and_breaks_ties_month_first(table, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    df = table(
        [(text,) for text in [*PARSEABLE_DATES, *UNPARSEABLE_DATES]], "written string"
    )
    formats = infer_formats(df, "written")
    assert formats.votes == {"D.M.Y": 2, "M.D.Y": 1, "D/M/Y": 1, "M/D/Y": 1}
    assert formats.rows["D.M.Y"] == 4 and formats.rows["unreadable"] == len(
        UNPARSEABLE_DATES
    )
    parsed = {
        text: row[::-1]
        for text, row in df.select("*", formats.read("written")).collect()
    }
    assert parsed == PARSEABLE_DATES | dict.fromkeys(
        UNPARSEABLE_DATES, ("unreadable", None)
    )


def test_infers_formats_independently_per_catalog(spark, data_with, out_dir, stored):
    rng = random.Random(8)

    def make_reports(max_first_field: int, max_second_field: int) -> list[dict]:
        texts = [*PARSEABLE_DATES, *UNPARSEABLE_DATES]
        for _ in range(150):
            fields = (
                rng.randint(1, max_first_field),
                rng.randint(1, max_second_field),
                2021,
            )
            texts.append(rng.choice("-/.").join(map(str, fields)))
        return [
            {"event_id": n, "event_date": text, **STUDY_REGION}
            for n, text in enumerate(texts)
        ]

    data_dir = data_with(
        slide_reports=make_reports(31, 13), added_reports=make_reports(13, 31)
    )
    result_df = infer_event_dates(spark, data_dir, out_dir)
    assert_matches_sql(result_df, load_statement("inferred_event_dates"), data_dir)
    ambiguous_df = result_df.where(F.col("event_date") == "3/7/2020").select(
        "source", "date_format"
    )
    assert collect_sorted_rows(ambiguous_df) == [
        ("added_reports", "M/D/Y"),
        ("slide_reports", "D/M/Y"),
    ]

    format_stats = stored("date_formats").where("source = 'slide_reports'").toPandas()
    counts = dict(zip(format_stats.date_format, format_stats.rows))
    dated_df = stored("dated_slide_reports")
    undated_df = stored("undated_slide_reports")
    assert (
        dated_df.columns == [*undated_df.columns, "event_time"]
        and len(undated_df.columns) == 13
    )
    assert undated_df.count() == counts.pop("unreadable") and dated_df.count() == sum(
        counts.values()
    )
    assert (
        round(format_stats.share.sum(), 9) == 1
        and (format_stats.votes <= format_stats.rows).all()
    )


def test_empty_catalogs_return_empty_result(spark, data_with):
    assert infer_event_dates(
        spark, data_with(slide_reports=[], added_reports=[])
    ).isEmpty()
