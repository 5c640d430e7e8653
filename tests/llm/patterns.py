"""Long words that weak hashes take for one another."""


def twins(letters: str = "ab", size: int = 1024) -> tuple[str, str]:
    """Two words whose letters follow the Thue-Morse sequence, with the letters swapped in one."""
    turns = [bin(i).count("1") % 2 for i in range(size)]
    return "".join(letters[t] for t in turns), "".join(letters[1 - t] for t in turns)
