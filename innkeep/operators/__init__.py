"""DataFrame operators: stays, validation, the hotel directory and reports."""
