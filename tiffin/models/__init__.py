"""Statistical models of delay, ratings, satisfaction and loyalty."""
