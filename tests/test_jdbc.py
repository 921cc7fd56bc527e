import datetime as dt

from shelfwise.sources.jdbc import bind


def test_parameters_bind_as_literals():
    q = bind("SELECT * FROM s WHERE d > :since AND store = :store AND n < :n",
             {"since": dt.datetime(2024, 3, 1), "store": "O'Hare", "n": 5})
    assert q == "SELECT * FROM s WHERE d > TIMESTAMP '2024-03-01 00:00:00' AND store = 'O''Hare' AND n < 5"
