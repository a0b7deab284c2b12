"""CLI option definitions and argument parsers."""

from collections.abc import Sequence
from datetime import date

from shelfrank.functions.dates import DayRange
from shelfrank.jobs.reports import REPORTS
from shelfrank.learning import click_model, forecast, next_day_ranker, suggestions
from shelfrank.schemas import LIST_DEPTH, MODELS
from shelfrank.streaming.clicks import ClickBurstStream, ClickMatchingStream
from shelfrank.streaming.monitoring import OutageStream, SlidingCtrStream
from shelfrank.streaming.new_products import NewProductStream
from shelfrank.streaming.rankings import TopCtrStream, TopProductsStream
from shelfrank.streaming.staging import ActiveAdsStream
from shelfrank.streaming.uploads import UploadCountStream

Assignments = Sequence[tuple[str, str]]

STREAMS = {
    "active-ads": ActiveAdsStream,
    "top-products": TopProductsStream,
    "top-ctr": TopCtrStream,
    "csv-uploads": UploadCountStream,
    "sliding-ctr": SlidingCtrStream,
    "click-matching": ClickMatchingStream,
    "click-bursts": ClickBurstStream,
    "new-products": NewProductStream,
    "outages": OutageStream,
}

TRAINERS = {
    "clicks": click_model.train_and_test,
    "next-day": next_day_ranker.train_and_test,
    "forecast": forecast.train_and_test,
    "suggestions": suggestions.train_and_test,
}


def day_range(text: str) -> DayRange:
    """Parse a date range such as ``2024-05-01..2024-05-07``, or a single date."""
    start, _, end = text.partition("..")
    return DayRange(date.fromisoformat(start), date.fromisoformat(end or start))


def day_list(text: str) -> tuple[date, ...]:
    """Parse comma-separated dates such as ``2024-05-30,2024-05-31``."""
    return tuple(map(date.fromisoformat, text.split(",")))


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` pair."""
    name, value = text.split("=", 1)
    return name, value


DAY_OPTION = {"type": date.fromisoformat, "metavar": "DAY"}
DAY_RANGE_OPTION = {"type": day_range, "metavar": "FIRST..LAST"}
FOLDER_OPTION = {"metavar": "FOLDER"}
FLAG_OPTION = {"action": "store_true"}
KEY_VALUE_OPTION = {"type": assignment, "action": "append"}

OPTIONS = {
    "data": {
        **FOLDER_OPTION,
        "help": "folder of the input tables, each at NAME.parquet",
    },
    "landing": {
        **FOLDER_OPTION,
        "help": "folder with a subfolder of CSV files per dataset",
    },
    "location": {
        **KEY_VALUE_OPTION,
        "metavar": "NAME=PATH",
        "help": "an input that lies elsewhere",
    },
    "output": {**FOLDER_OPTION, "help": "where the results go"},
    "staged": {
        **FOLDER_OPTION,
        "help": "a daily job's staging folder, or a folder of history tables",
    },
    "saved": {
        **FOLDER_OPTION,
        "help": "the output folder of the training or summarizing command",
    },
    "run_date": {**DAY_OPTION, "help": "the run handles the day before"},
    "today": {**DAY_OPTION, "help": "the day on which the command counts as being run"},
    "run_dates": {**DAY_RANGE_OPTION, "help": "each run handles the day before"},
    "due": {**DAY_RANGE_OPTION, "help": "the days that should be in the history"},
    "dates": {**DAY_RANGE_OPTION, "help": "a single day or a range"},
    "days": {**DAY_RANGE_OPTION, "nargs": "+", "help": "single days or ranges"},
    "training_days": {**DAY_RANGE_OPTION, "help": "the days to learn from"},
    "test_days": {
        **DAY_RANGE_OPTION,
        "help": "the later days on which the model is judged",
    },
    "depth": {"type": int, "help": f"length of a list; {LIST_DEPTH} by default"},
    "strict": {
        **FLAG_OPTION,
        "help": "stop at unreadable input instead of only setting it aside",
    },
    "resume": {
        **FLAG_OPTION,
        "help": "continue from what the day's latest run has staged",
    },
    "from_database": {
        **FLAG_OPTION,
        "help": "read from the database named in the environment",
    },
    "to_database": {
        **FLAG_OPTION,
        "help": "publish to the database named in the environment instead",
    },
    "advertiser": {"metavar": "ID", "help": "an id from the advertiser list"},
    "model": {"help": " or ".join(MODELS)},
    "kind": {"choices": list(REPORTS)},
    "job": {"choices": list(STREAMS)},
    "learner": {"choices": list(TRAINERS)},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '10 minutes'",
    },
    "files_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "most input files in one batch",
    },
    "name": {"help": "one of the names that the queries command prints"},
    "param": {
        **KEY_VALUE_OPTION,
        "metavar": "NAME=VALUE",
        "help": "a date or other setting of the query",
    },
}
