from vaultline.sources.schemas import TABLE_SCHEMAS
from vaultline.sources.tables import Tables, load_tables

__all__ = ["TABLE_SCHEMAS", "Tables", "load_tables"]
