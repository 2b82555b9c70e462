"""Writers for raw CSV loads, stored tables, the gold layer and search documents."""
