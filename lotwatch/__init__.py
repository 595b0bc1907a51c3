"""lotwatch: operational alerts over a catalogue of bookable parking listings, on Spark.

The package reports recently deactivated listings, recent scheduled-price updates and
coming days that are nearly sold out, in detail and in summary, plus the catalogue and
data-quality views those reports depend on. Every report is a function from DataFrames
to a DataFrame; nothing is collected to the driver except the one-row run window.
"""

from lotwatch.params import AlertParams, resolve_params
from lotwatch.sources.tables import Tables, read_tables

__all__ = ["AlertParams", "Tables", "read_tables", "resolve_params"]
