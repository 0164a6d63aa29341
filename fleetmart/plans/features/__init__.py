"""The failure prediction feature table: input preparation, build, validation and maintenance."""
