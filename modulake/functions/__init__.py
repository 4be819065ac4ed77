"""Column expressions shared by the jobs."""

from modulake.functions.text import (
    MODULE_TYPES,
    abr_of,
    has_bible_name,
    is_bible_module,
    is_dictionary_module,
    strip_bom,
    type_suffix,
    whole_int,
)

__all__ = [
    "MODULE_TYPES",
    "abr_of",
    "has_bible_name",
    "is_bible_module",
    "is_dictionary_module",
    "strip_bom",
    "type_suffix",
    "whole_int",
]
