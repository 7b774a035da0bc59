"""Entity resolution for winning firms, and network analysis of firms and buyers."""
