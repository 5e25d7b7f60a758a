"""Column layouts of the catalogue sheet and the object-type lookup."""

from __future__ import annotations

from pyspark.sql import types as T

# The accession number: the record key, set only on a record's first row.
KEY = "accession_no_csv"

# The 49 value columns of a catalogue sheet, in the sheet's order.
VALUE_COLUMNS: list[str] = [
    "image",
    "object_work_type",
    "title_text",
    "preference",
    "title_language",
    "creator_2",
    "creator_1",
    "creator_role",
    "creation_date",
    "creation_place_original_location",
    "styles_periods_indexing_terms",
    "inscriptions",
    "inscription_language",
    "scale_type",
    "shape",
    "materials_name",
    "techniques_name",
    "object_colour",
    "edition_description",
    "physical_appearance",
    "subject_terms_1",
    "subject_terms_2",
    "subject_terms_3",
    "subject_terms_4",
    *[f"context_{i}" for i in range(1, 25)],
    "sgcool_label_text",
]

# All 50 sheet columns: the key first, then the value columns.
SHEET_COLUMNS: list[str] = [KEY, *VALUE_COLUMNS]

SHEET_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SHEET_COLUMNS])

# Landed sheet rows: scan position and provenance, then the 50 sheet columns.
ROW_META_COLUMNS: list[str] = ["row_idx", "sheet_file", "line_no", "loaded_at"]

CATALOG_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_idx", T.LongType(), False),
        T.StructField("sheet_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
        *SHEET_SCHEMA.fields,
    ]
)

# Object-type lookup: a term searched for in the type text, the category it
# assigns, and the two care intervals in days.
LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("object_type", T.StringType(), True),
        T.StructField("artefact_type", T.StringType(), True),
        T.StructField("regular_cleaning", T.StringType(), True),
        T.StructField("conservation_cleaning", T.IntegerType(), True),
    ]
)
LOOKUP_COLUMNS: list[str] = [f.name for f in LOOKUP_SCHEMA.fields]
