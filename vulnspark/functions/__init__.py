"""Column expressions for type conversion, validation and parsing of CVE data formats."""
