"""Reading, calendar building and writing of the star schema tables."""
