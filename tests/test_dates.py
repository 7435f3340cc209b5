from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from scarpline.functions.dates import parse_epoch, parse_event_time


def test_parses_valid_dates(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    expected = {
        "07/31/2020 01:05:00 PM": datetime(2020, 7, 31, 13, 5),
        "01/01/2021 12:00:00 AM": datetime(2021, 1, 1),
        "01/01/2021 12:30:59 PM": datetime(2021, 1, 1, 12, 30, 59),
        "  2020-02-29 ": datetime(2020, 2, 29),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    assert evaluate(parse_event_time("t"), "t string", expected) == [*expected.values()]


def test_unparseable_dates_return_null(evaluate):
    invalid_dates = [
        *(
            None,
            "",
            "unknown",
            "2021-02-29",
            "0000-01-01",
            "2020-7-31",
            "2019-07",
            "2020-07-31\n",
        ),
        *(
            "\t2020-07-31",
            "2020-07-31T13:05:00",
            "2020-07-31 24:00:00",
            "2020-07-31 13:05:60",
        ),
        *("07/31/2020 00:05:00 AM", "07/31/2020 13:05:00 PM", "07/31/2020 01:05:00 pm"),
        *(
            "07/31/2020",
            "31/07/2020 10:00:00 AM",
            "٢٠٢٠-٠٧-٣١",
            "2020-07-31 13:05:00.5",
        ),
    ]
    assert set(evaluate(parse_event_time("t"), "t string", invalid_dates)) == {None}


def test_strict_mode_raises_with_invalid_value_in_message(evaluate):
    strict_expr = parse_event_time("t", strict=True)
    assert evaluate(strict_expr, "t string", ["2020-07-31", None]) == [
        datetime(2020, 7, 31),
        None,
    ]
    with pytest.raises(PySparkException, match="Unreadable date: soon"):
        evaluate(strict_expr, "t string", ["soon"])


def test_parses_epochs(evaluate):
    expected = {
        "days since 1900-12-31": date(1900, 12, 31),
        "days since  2017-01-01 00:00 ": date(2017, 1, 1),
        "2022-07-01T00:00:00": date(2022, 7, 1),
        **dict.fromkeys(
            ["Days since 2000-01-01", "days since 2000-1-1", "hours since 2000-01-01"]
        ),
    }
    assert evaluate(parse_epoch("t"), "t string", expected) == [*expected.values()]
