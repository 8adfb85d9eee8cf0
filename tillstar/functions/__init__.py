"""Column expressions: exact money arithmetic, UTC dates, report labels and keys."""
