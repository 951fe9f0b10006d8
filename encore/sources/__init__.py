"""Readers for the landed inputs and the typed views derived from them."""

from encore.sources.catalog import (
    CATALOG_COLUMNS,
    read_catalog_rows,
    read_catalog_splits,
)
from encore.sources.images import image_id_of, read_image_files, read_image_folder
from encore.sources.lines import read_numbered_lines
from encore.sources.plays import (
    PLAY_LINE_COLUMNS,
    classify_play_lines,
    hand_parsed_lines,
    parse_rating_lines,
    rated_line_filter,
    read_play_lines,
    typed_plays,
    unparsable_rating_lines,
)
from encore.sources.text import read_text_lines

__all__ = [
    "CATALOG_COLUMNS",
    "PLAY_LINE_COLUMNS",
    "classify_play_lines",
    "hand_parsed_lines",
    "image_id_of",
    "parse_rating_lines",
    "rated_line_filter",
    "read_catalog_rows",
    "read_catalog_splits",
    "read_image_files",
    "read_image_folder",
    "read_numbered_lines",
    "read_play_lines",
    "read_text_lines",
    "typed_plays",
    "unparsable_rating_lines",
]
