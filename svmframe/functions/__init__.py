"""Column expressions over the sparse form; all run inside the JVM (no Python UDFs)."""

from svmframe.functions.sparse import (
    DECIMAL_PATTERN,
    densify,
    hash_unit,
    is_decimal,
    libsvm_line,
    nonzero_count,
    nonzero_entries,
    truncate_entries,
    value_at,
    vector_key,
)
