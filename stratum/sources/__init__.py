"""File sources and sinks: staged files, loads with error policies, exports."""
