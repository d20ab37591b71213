"""DuckDB SQL equivalents of the corpus reports, used by the tests as an independent reference."""

from importlib import resources

NEAREST_EMBEDDINGS = (
    resources.files(__package__) / "sql" / "nearest_embeddings.sql"
).read_text("utf-8")
