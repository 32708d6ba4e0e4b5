"""Named end-to-end queries taking (spark, data_dir), with reference SQL beside them."""
