"""Column functions: JSON documents, value casts and mixed-format date-times."""

from feedlake.functions import coerce, json, timestamps

__all__ = ["coerce", "json", "timestamps"]
