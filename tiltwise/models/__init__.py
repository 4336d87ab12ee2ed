"""The five detector families. Each fits many configurations and folds in shared data passes."""
