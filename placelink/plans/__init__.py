"""Jobs that compose the operators to maintain warehouse tables. Each can be restarted at any point."""
