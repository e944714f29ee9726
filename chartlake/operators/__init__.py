"""DataFrame-to-DataFrame transformations. They never write to the data lake."""
