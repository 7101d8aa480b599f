"""A key-value client made up for the tests: it writes its calls to a file."""


class FileClient:
    def __init__(self, path):
        self.path = path

    def hset(self, key, mapping):
        with open(self.path, "a") as f:
            for field, value in mapping.items():
                f.write(f"hset {key} {field} {value}\n")

    def set(self, key, value):
        with open(self.path, "a") as f:
            f.write(f"set {key} {value}\n")

    def hdel(self, key, field):
        with open(self.path, "a") as f:
            f.write(f"hdel {key} {field}\n")

    def delete(self, key):
        with open(self.path, "a") as f:
            f.write(f"delete {key}\n")
