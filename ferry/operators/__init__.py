"""Generic DataFrame operators. They take column names as parameters and know no sample schema."""
