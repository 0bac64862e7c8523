"""Column names shared by the customs analyses, and default report settings."""

RECORD_ID = "record_id"
ROW_ID = "row_id"
ORIGIN = "countryorigin_iso3"
EXPORT = "countryexport_iso3"
VALUE = "dutiablevaluephp"
GOODS = "hscode"
DESCRIPTION = "goodsdescription"

CHINA = "CHN"
DEFAULT_CHUNKS = 4
PREVIEW_ROWS = 5

# Number of leading records in the default working extract and in its preview.
EXTRACT_SIZES = (100_000, 1_000)
