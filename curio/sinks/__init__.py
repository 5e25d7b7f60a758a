"""Writers: reports, one file per row, generations of output folders, delivery."""
