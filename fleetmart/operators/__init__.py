"""Generic DataFrame transformations, parameterised by column name and independent of the drive and taxi datasets."""
