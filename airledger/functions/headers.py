"""Rules for normalizing source field names to snake_case column names.

The rules run in Python because Spark has no Unicode normalization. They are only applied to names,
either from a schema at planning time or from a feed's field names after Spark deduplicates them.
"""

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

NameRule = Callable[[str], str]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _strip_accents(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name)
    return decomposed.translate(
        {ord(c): None for c in decomposed if unicodedata.combining(c)}
    )


def label_name(label: str) -> str:
    """Convert a spreadsheet header to snake_case: ``Razão Social`` -> ``razao_social``."""
    return re.sub(r"[ .-]", "_", _strip_accents(label).strip().lower())


def camel_name(field: str) -> str:
    """Convert a CamelCase field to snake_case: ``ICAOEmpresaAérea`` -> ``icao_empresa_aerea``.

    ``ICAO`` always becomes the first word. Other acronyms and digits are dropped.
    """
    parts = _strip_accents(field).split("ICAO")
    prefix = ["icao"] if len(parts) > 1 else []
    return "_".join(prefix + re.findall("[A-Z][a-z]+", "".join(parts))).lower()


def normalize_column_names(raw_names: Sequence[str], rule: NameRule) -> list[str]:
    """Apply a naming rule to each column name, raising on empty or duplicate results."""
    names = [rule(raw) for raw in raw_names]
    counts = Counter(names)
    invalid_names = {
        raw: name for raw, name in zip(raw_names, names) if not name or counts[name] > 1
    }
    if invalid_names:
        raise ValueError(f"field names would be empty or clash: {invalid_names}")
    return names


def apply_name_rule(rule: NameRule, raw_name: Column | str) -> Column:
    """Apply a naming rule to a column of non-null names using a pandas UDF."""
    return pandas_udf(lambda names: names.map(rule), "string")(raw_name)
