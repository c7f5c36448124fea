"""Folder names the scraper derives from channel names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine characters file systems reserve; each becomes '_'.
RESERVED_CHARACTERS = '<>:"/\\|?*'
# White space removed from both ends of a folder name: the characters Python's
# str.isspace() accepts.
WHITE_SPACE = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def channel_folder(name: Column) -> Column:
    """Channel name to folder name: reserved characters to '_', outer white space removed."""
    replaced = F.translate(name, RESERVED_CHARACTERS, "_" * len(RESERVED_CHARACTERS))
    return F.regexp_replace(replaced, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")
