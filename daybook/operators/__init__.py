"""Generic DataFrame operators, independent of the three datasets."""
