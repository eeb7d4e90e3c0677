"""Writers: the keyed table, topic records, console previews."""
