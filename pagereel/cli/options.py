"""CLI arguments shared across subcommands."""

from datetime import date, datetime
from pathlib import Path

from pagereel.operators.curate import IMAGE_PREFIX
from pagereel.schemas import KINDS


class Option:
    """An argument definition for ``ArgumentParser.add_argument``. Any default is appended to the help text."""

    def __init__(self, name: str, help_text: str, **kwargs):
        self.name = name
        self.settings = {
            "help": (
                f"{help_text} (default: %(default)s)"
                if "default" in kwargs
                else help_text
            ),
            **kwargs,
        }


# Inputs
CATALOG = Option("catalog", "table of the catalogue's titles")
LISTINGS = Option("listings", "table of flat listings")
PUBLISHED = Option("published", "folder of the versioned table of published movies")
FOLDER = Option("folder", "flat folder of page files")
LANDING = Option("landing", "landing area; pages lie in raw/KIND below it")
DATA_DIR = Option("data_dir", "folder of the input tables")
SOURCE = (
    Option(
        "catalog",
        "table of the catalogue's titles, or the https address of its listing service",
    ),
    Option("--token-file", "file that holds the service's bearer token", type=Path),
    Option(
        "--translation",
        "language of the service's titles and overviews",
        default="pt-BR",
    ),
    Option("--connections", "requests to the service at a time", type=int, default=8),
)

# Date ranges and filters
RUN_TIME = Option(
    "--run-time",
    "by default now; repeat a time to finish a stopped run",
    type=datetime.fromisoformat,
)
DAYS = (
    Option("first_day", "first day, as YYYY-MM-DD", type=date.fromisoformat),
    Option("last_day", "last day, included", type=date.fromisoformat),
)
DELAY = Option("--delay", "days to look back", type=int, default=1)
KIND = Option("--kind", "kind of titles", choices=KINDS, default="movie")
LANGUAGE = Option("--language", "original language", default="en")

# Curation settings
GENRES = Option(
    "--genres", "lookup table with id_cat and category; by default the standard genres"
)
IMAGE_PREFIX_OPTION = Option(
    "--image-prefix", "what turns an image path into a link", default=IMAGE_PREFIX
)
INTAKE = Option(
    "--intake",
    "folder for accepted pages and quarantined files; by default beside the output",
)
CURATION = (IMAGE_PREFIX_OPTION, GENRES, INTAKE, KIND)

# Outputs
OUTPUT = Option("output", "folder to write to")
PROGRESS = Option("progress", "folder from which the next run resumes")
CONTAINER = Option("--container", "folder that receives the page files", default="data")
SAVE = Option(
    "--save",
    "new folder for the whole result as Parquet; by default its first rows are shown",
)
