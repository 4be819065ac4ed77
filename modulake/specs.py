"""Declarative table specs: what each module table must hold and how it is published.

Validation rules and consolidated outputs are both driven by these specs, so adding a table
means adding a spec, not code. Specs are listed in rule order: validation reports name failed
tables in this order.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Col:
    """One column of a module table.

    ``integer`` columns are converted by the whole-number rule; ``optional`` columns may be
    absent from a module and are then NULL. ``fallback`` names the column a validation probe
    reads when this optional column is absent.
    """

    name: str
    integer: bool = False
    optional: bool = False
    fallback: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A module table: where its staged rows live, its columns, key and published name."""

    mtype: str
    table: str
    source: str
    required: bool
    columns: tuple[Col, ...]
    key: tuple[str, ...] | None
    output: str
    tag_module: bool

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if not c.optional]

    @property
    def optional_columns(self) -> list[Col]:
        return [c for c in self.columns if c.optional]

    @property
    def integer_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.integer]

    @property
    def output_columns(self) -> list[str]:
        tags = ["abr", "module"] if self.tag_module else ["abr"]
        return tags + self.column_names

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _t(*names: str) -> tuple[Col, ...]:
    return tuple(Col(n) for n in names)


BIBLE_SPECS: tuple[TableSpec, ...] = (
    TableSpec("bible", "info", "info_rows", True, _t("name", "value"), ("name",), "bible_info", False),
    TableSpec(
        "bible", "books", "book_rows", True,
        (Col("book_number", integer=True), *_t("book_color", "short_name", "long_name"),
         Col("sorting_order", integer=True, optional=True)),
        ("book_number",), "bible_books", False,
    ),
    TableSpec(
        "bible", "books_all", "book_rows", False,
        (Col("book_number", integer=True), *_t("book_color", "short_name"),
         Col("title", optional=True, fallback="long_name"), Col("long_name"),
         Col("is_present", integer=True), Col("sorting_order", integer=True, optional=True)),
        ("book_number",), "bible_books_all", False,
    ),
    TableSpec(
        "bible", "verses", "verse_rows", True,
        (Col("book_number", integer=True), Col("chapter", integer=True), Col("verse", integer=True), Col("text")),
        ("book_number", "chapter", "verse"), "bible_verses", False,
    ),
    TableSpec(
        "bible", "introductions", "cell_rows", False,
        (Col("book_number", integer=True), Col("introduction")),
        ("book_number",), "bible_introductions", False,
    ),
    TableSpec(
        "bible", "stories", "story_rows", False,
        (Col("book_number", integer=True), Col("chapter", integer=True), Col("verse", integer=True),
         Col("order_if_several", integer=True, optional=True), Col("title", optional=True)),
        ("book_number", "chapter", "verse", "order_if_several"), "bible_stories", False,
    ),
    TableSpec(
        "bible", "morphology_indications", "cell_rows", False,
        _t("indication", "applicable_to", "language", "meaning"),
        ("indication", "applicable_to", "language"), "bible_morphology_indications", False,
    ),
)

DICTIONARY_SPECS: tuple[TableSpec, ...] = (
    TableSpec("dictionary", "info", "info_rows", True, _t("name", "value"), ("name",), "dictionary_info", True),
    TableSpec(
        "dictionary", "dictionary", "dictionary_rows", True,
        (*_t("topic", "definition"), *(Col(n, optional=True) for n in
                                       ("short_definition", "lexeme", "transliteration", "pronunciation"))),
        ("topic",), "dictionary_entries", True,
    ),
    TableSpec("dictionary", "content_fragments", "cell_rows", False, _t("id", "fragment"), ("id",),
              "dictionary_content_fragments", True),
    TableSpec("dictionary", "morphology_indications", "cell_rows", False,
              _t("indication", "applicable_to", "meaning"), ("indication", "applicable_to"),
              "dictionary_morphology_indications", True),
    TableSpec("dictionary", "morphology_topics", "cell_rows", False, _t("indication", "topic"),
              ("indication", "topic"), "dictionary_morphology_topics", True),
    TableSpec("dictionary", "cognate_strong_numbers", "cell_rows", False,
              (Col("group_id", integer=True), Col("strong_number")), ("group_id", "strong_number"),
              "dictionary_cognate_strong_numbers", True),
    TableSpec(
        "dictionary", "words", "cell_rows", False,
        (*_t("variation", "standard_form"),
         *(Col(n, integer=True, optional=True) for n in ("book_number", "chapter_number", "verse_number"))),
        None, "dictionary_words", True,
    ),
    TableSpec("dictionary", "words_processing", "cell_rows", False, _t("type", "input", "output"),
              ("type", "input"), "dictionary_words_processing", True),
)

SPECS_BY_TYPE: dict[str, tuple[TableSpec, ...]] = {"bible": BIBLE_SPECS, "dictionary": DICTIONARY_SPECS}


def _annotation(mtype: str, table: str, integers: str, text: str | None = None) -> TableSpec:
    columns = [Col(n, integer=True, optional=True) for n in integers.split()]
    if text:
        columns.append(Col(text, optional=True))
    return TableSpec(mtype, table, "module_files", True, tuple(columns), None, table, True)


# Modules that annotate the text of others keep their content in one table each.
ANNOTATION_SPECS: tuple[TableSpec, ...] = (
    _annotation("commentaries", "commentaries",
                "book_number chapter_number_from verse_number_from chapter_number_to verse_number_to", "text"),
    _annotation("crossreferences", "cross_references",
                "book chapter verse verse_end book_to chapter_to verse_to_start verse_to_end votes"),
    _annotation("subheadings", "subheadings", "book_number chapter verse order_if_several", "subheading"),
    _annotation("devotions", "devotions", "day", "devotion"),
    _annotation("plan", "reading_plan", "day evening item book_number start_chapter start_verse end_chapter end_verse"),
)


def spec_for(mtype: str, table: str) -> TableSpec:
    for s in SPECS_BY_TYPE[mtype]:
        if s.table == table:
            return s
    raise KeyError(f"no spec for {mtype}.{table}")


def spec_by_output(output: str) -> TableSpec:
    for specs in SPECS_BY_TYPE.values():
        for s in specs:
            if s.output == output:
                return s
    raise KeyError(output)
