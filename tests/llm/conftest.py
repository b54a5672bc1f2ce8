import pytest


@pytest.fixture(scope="session")
def blanks():
    return " \t\n\x0b\f\r"
