"""Text helpers: file names from landing paths and the email shape rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email shape required of customer changes: letters, digits, underscore, hyphen
# and dot on each side of the at sign, then a dot and a 2-5 letter suffix.
# ASCII letters only; the whole text must match.
EMAIL_PATTERN = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})\z"


def file_name(path: Column | str) -> Column:
    """Last component of a landing path (names repeat across folders, so not a key)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def is_valid_email(email: Column | str) -> Column:
    e = F.col(email) if isinstance(email, str) else email
    return e.rlike(EMAIL_PATTERN)
