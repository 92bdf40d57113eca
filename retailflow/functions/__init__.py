"""Column expressions shared by the jobs."""

from retailflow.functions.columns import (
    AGE_BANDS,
    age_band,
    club_status_code,
    file_name,
    is_plain_article_id,
    news_frequency_code,
    normalize_label,
    null_outside,
    pad_article_id,
    parse_day,
    strip_jpg,
    week_start,
)

__all__ = [
    "AGE_BANDS",
    "age_band",
    "club_status_code",
    "file_name",
    "is_plain_article_id",
    "news_frequency_code",
    "normalize_label",
    "null_outside",
    "pad_article_id",
    "parse_day",
    "strip_jpg",
    "week_start",
]
