"""Data quality audits of inputs and published outputs, to review before relying on a ranking."""
